"""Roll up expired requests into daily summaries that contain no host information."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.ranking import sum_hits
from logtally.sinks.tables import PartitionedTable, partitions_of
from logtally.sources.filesystem import list_file_names, join_path, touch

logger = logging.getLogger(__name__)

_SUMMARY_SCHEMA = (
    "date date, endpoint string, status int, hits bigint, bytes bigint, run bigint"
)


class RetentionPolicy:
    """Retains detail rows for recent days and replaces older days with summaries.

    Args:
        spark: The Spark session.
        detail_table: The name of a catalog table of clean requests, partitioned by ``date``.
            Expired partitions are dropped through the catalog, so their files are deleted for a
            managed table and left in place for an external table.
        summary_dir: The directory that stores hits and bytes per date, endpoint and status.
        days: The retention period in calendar days, ending at the latest date in the table.
            Requests with a null date never expire.
    """

    def __init__(
        self, spark: SparkSession, detail_table: str, summary_dir: str, days: int = 28
    ) -> None:
        if days < 1:
            raise ValueError(f"At least one day must be kept, not {days}")
        self._spark = spark
        self._detail_table = detail_table
        self._summaries = PartitionedTable(
            str(summary_dir), _SUMMARY_SCHEMA, ("run", "date")
        )
        self._finished_runs = join_path(summary_dir, "_finished")
        self._days = days

    def enforce(self) -> list[datetime.date]:
        """Summarize expired dates, drop their detail partitions, and return those dates.

        Summaries are partitioned by run ID, and a run is marked finished once its detail partitions
        are dropped. An interrupted run is resumed first and overwrites its own summaries. Requests
        that arrive after their partition was dropped are added to that date by a later run.
        """
        run_id = len(list(list_file_names(self._spark, self._finished_runs)))
        resumed_dates = []
        pending_summaries = self._summaries.read(self._spark, [run_id])
        if not pending_summaries.isEmpty():
            resumed_dates = self._still_in_detail(pending_summaries)
            self._complete(run_id, resumed_dates)
            run_id += 1
        dates = sorted(filter(None, partitions_of(self._detail(), "date")))
        expired_dates = [
            date for date in dates if (dates[-1] - date).days >= self._days
        ]
        if expired_dates:
            self._complete(run_id, expired_dates)
        logger.info(
            "%s: %d days summarized",
            self._detail_table,
            len(resumed_dates + expired_dates),
        )
        return sorted(resumed_dates + expired_dates)

    def inventory(self) -> DataFrame:
        """Return the stored row count, total hits and total bytes per date and ``tier``."""
        detail = self._detail().selectExpr(
            "date", "'detail' AS tier", "1 AS hits", "content_size AS bytes"
        )
        summaries = self._summaries.read(self._spark).withColumn(
            "tier", F.lit("summary")
        )
        combined = detail.unionByName(summaries.select(detail.columns))
        return combined.groupBy("date", "tier").agg(
            F.count("*").alias("stored_rows"),
            F.sum("hits").alias("hits"),
            F.sum("bytes").alias("bytes"),
        )

    def _detail(self) -> DataFrame:
        return self._spark.table(self._detail_table)

    def _complete(self, run_id: int, dates: list[datetime.date]) -> None:
        if dates:
            self._summaries.replace_partitions(
                self._totals(dates).withColumn("run", F.lit(run_id))
            )
            self._drop_detail(dates)
        touch(self._spark, join_path(self._finished_runs, str(run_id)))

    def _totals(self, dates: list[datetime.date]) -> DataFrame:
        return (
            self._detail()
            .filter(F.col("date").isin(dates))
            .groupBy("date", "endpoint", "status")
            .agg(F.count("*").alias("hits"), F.sum("content_size").alias("bytes"))
        )

    def _still_in_detail(self, summaries: DataFrame) -> list[datetime.date]:
        """Return the dates whose detail rows still cover every hit in ``summaries``.

        The other dates were dropped just before the failure, so any rows they have arrived later.
        """
        dates = partitions_of(summaries, "date")
        negated_totals = self._totals(dates).withColumn("hits", -F.col("hits"))
        hit_deltas = sum_hits(
            summaries.drop("run").unionByName(negated_totals),
            "date",
            "endpoint",
            "status",
        )
        return sorted(
            set(dates) - set(partitions_of(hit_deltas.filter("hits > 0"), "date"))
        )

    def _drop_detail(self, dates: list[datetime.date]) -> None:
        partitions = ", ".join(f"PARTITION (date = '{date}')" for date in dates)
        self._spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) DROP IF EXISTS {partitions}",
            args={"name": self._detail_table},
        )
