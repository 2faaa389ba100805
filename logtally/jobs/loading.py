"""Load a log folder into a persistent request table partitioned by date."""

import datetime
import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.cleaning import clean_lines
from logtally.sinks.tables import PartitionedTable, Written, partitions_of
from logtally.sources.logs import read_logs
from logtally.sources.scratch import materialize
from logtally.sources.tables import REQUESTS_SCHEMA

logger = logging.getLogger(__name__)


class ReconciliationError(RuntimeError):
    """Raised when counts in the stored output do not match the input."""


class PartitionsExistError(RuntimeError):
    """Raised when a load targets existing ``days`` not listed in ``replace`` or ``keep``."""

    def __init__(self, days: Collection[datetime.date | None]) -> None:
        self.days = sorted(days, key=str)
        super().__init__(
            f"Name these stored days to replace or keep: {list(map(str, self.days))}"
        )


def request_table(path: str) -> PartitionedTable:
    """Return the cleaned request table at ``path``, partitioned by date (including null)."""
    return PartitionedTable(str(path), REQUESTS_SCHEMA)


def load_requests(
    spark: SparkSession,
    log_folder: str,
    table: PartitionedTable,
    replace: Collection[datetime.date | None] = (),
    keep: Collection[datetime.date | None] = (),
) -> Written:
    """Write the folder's cleaned requests to ``table``, partitioned by date.

    Logs usually contain a few late-arriving lines, which must not overwrite earlier partitions.
    Any incoming date that already exists must therefore be listed: in ``replace`` to overwrite its
    partition, or in ``keep`` to preserve it and skip the incoming lines. ``None`` refers to the
    null-date partition. To append late-arriving lines, use ``IncrementalLoader``.

    Raises:
        PartitionsExistError: The input has lines for unlisted existing dates. Nothing was written.
    """
    requests = clean_lines(read_logs(spark, log_folder).drop("file_name"))
    for date in keep:
        requests = requests.filter(~F.col("date").eqNullSafe(date))
    if not table.read(spark).isEmpty():
        requests = materialize(requests, "requests")
        existing_dates = partitions_of(
            table.read(spark, partitions_of(requests, "date")), "date"
        )
        if conflicting_dates := set(existing_dates) - set(replace):
            raise PartitionsExistError(conflicting_dates)
    written = table.replace_partitions(requests)
    _reconcile_row_counts(table.read(spark, written.partitions), written)
    return written


def reload_date(
    spark: SparkSession, log_folder: str, table: PartitionedTable, date: datetime.date
) -> Written:
    """Overwrite one date partition with the requests currently in the log folder.

    A date's lines can be in any file, so all files are scanned, but only lines matching its day
    of the month are parsed. If the partition exists but the logs no longer have requests for it,
    it is left unchanged and a ``ReconciliationError`` is raised.
    """
    lines = read_logs(spark, log_folder).filter(
        F.col("value").contains(f"[{date.day:02d}/")
    )
    requests = clean_lines(lines.drop("file_name")).filter(
        F.col("date") == date.isoformat()
    )
    written = table.replace_partitions(requests)
    _reconcile_row_counts(table.read(spark, [date]), written)
    return written


def summarize_stored_days(requests: DataFrame) -> DataFrame:
    """Count requests, distinct hosts, distinct endpoints and total bytes per date."""
    return requests.groupBy("date").agg(
        F.count("*").alias("requests"),
        F.count_distinct("host").alias("hosts"),
        F.count_distinct("endpoint").alias("endpoints"),
        F.sum("content_size").alias("bytes"),
    )


def _reconcile_row_counts(stored: DataFrame, written: Written) -> None:
    stored_count = stored.count()
    if stored_count != written.rows:
        raise ReconciliationError(
            f"{written.rows} lines were kept, but {stored_count} are stored"
        )
    logger.info("%d requests stored for %d days", stored_count, len(written.partitions))
