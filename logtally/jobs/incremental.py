"""Load new log files incrementally."""

import datetime
import logging
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.cleaning import fill_missing, with_date
from logtally.operators.parsing import parse_lines_with_audit
from logtally.sinks.tables import BatchTable
from logtally.sources.filesystem import join_path
from logtally.sources.logs import list_logs, read_listed_logs
from logtally.sources.scratch import cached, materialize
from logtally.sources.tables import REQUESTS_SCHEMA

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PendingLoad:
    """A written but uncommitted batch, with the ``lines`` count of each of its files."""

    batch_id: int
    file_count: int
    files: DataFrame


class IncrementalLoader:
    """Appends the requests of each log file to a stored table exactly once.

    A run processes all new files in batches of ``files_per_batch``. It writes a batch's requests
    under the ID after the last committed one, then commits by recording the files in a manifest.
    If it fails in between, the next run reuses the batch ID and overwrites the uncommitted rows.
    Files are tracked by name, so a renamed copy is loaded again. Runs must not be concurrent.
    """

    def __init__(
        self,
        spark: SparkSession,
        log_folder: str,
        store_folder: str,
        files_per_batch: int = 10_000,
    ) -> None:
        self._files_per_batch = files_per_batch
        self._spark = spark
        self._log_folder = log_folder
        self._requests = BatchTable(
            join_path(store_folder, "requests"), f"file_name string, {REQUESTS_SCHEMA}"
        )
        self._files = BatchTable(
            join_path(store_folder, "files"),
            "file_name string, run_date date, lines bigint",
        )

    def run(self, run_date: datetime.date) -> int:
        """Load all files not yet in the manifest and return the number loaded."""
        loaded_count = 0
        while batch := self.store_requests():
            self.record_files(batch, run_date)
            loaded_count += batch.file_count
            if batch.file_count < self._files_per_batch:
                break
        return loaded_count

    def store_requests(self) -> PendingLoad | None:
        """Write the next batch's requests without committing; return None if no files are new."""
        manifest = self._files.read(self._spark)
        new_files = list_logs(self._spark, self._log_folder).join(
            manifest, "file_name", "left_anti"
        )
        names = [
            row.file_name
            for row in new_files.orderBy("file_name").take(self._files_per_batch)
        ]
        if not names:
            return None
        batch_id = self._next_batch_id()
        # Add a zero count per file so that empty files are recorded too.
        zero_counts = self._spark.createDataFrame(
            pa.table({"file_name": names})
        ).selectExpr("*", "0")
        with cached(
            parse_lines_with_audit(
                read_listed_logs(self._spark, self._log_folder, names)
            )
        ) as lines:
            requests = with_date(
                fill_missing(lines.filter("missing = ''"), "content_size")
            )
            self._requests.write_batch(requests, batch_id)
            line_counts = lines.selectExpr("file_name", "1 AS lines").union(zero_counts)
            files = line_counts.groupBy("file_name").agg(F.sum("lines").alias("lines"))
            return PendingLoad(batch_id, len(names), materialize(files, "loaded-files"))

    def record_files(self, batch: PendingLoad, run_date: datetime.date) -> None:
        """Commit a batch by recording its files in the manifest, making its requests visible."""
        # Write a single file so that the commit is atomic.
        entries = batch.files.withColumn("run_date", F.lit(run_date)).coalesce(1)
        self._files.write_batch(entries, batch.batch_id)
        logger.info("%s: %d new files loaded", self._log_folder, batch.file_count)

    def requests(self) -> DataFrame:
        """Return all committed requests, each with its ``file_name``."""
        stored = self._requests.read(self._spark)
        return stored.filter(F.col("batch_id") < self._next_batch_id()).drop("batch_id")

    def loaded_files(self) -> DataFrame:
        """Return ``run_date``, ``lines`` and stored request and byte totals per committed file."""
        by_file = self.requests().groupBy("file_name")
        totals = by_file.agg(
            F.count("*").alias("requests"), F.sum("content_size").alias("bytes")
        )
        files = self._files.read(self._spark).drop("batch_id")
        return files.join(totals, "file_name", "left").fillna(
            {"requests": 0, "bytes": 0}
        )

    def _next_batch_id(self) -> int:
        last_batch_id = self._files.read(self._spark).agg(F.max("batch_id")).first()[0]
        return 0 if last_batch_id is None else last_batch_id + 1
