"""Maintain a table of daily URL hits, with upserts for late-arriving logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.ranking import count_daily_hits
from logtally.sinks.tables import UpsertTable, partitions_of
from logtally.sources.scratch import cached

_SCHEMA = (
    "date date, endpoint string, hits bigint, inserted_by string, updated_by string"
)


class DailyUrlHits:
    """Hits per date and endpoint, with the batches that inserted and last updated each row."""

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self._spark = spark
        self._table = UpsertTable(table_path, _SCHEMA)

    def merge(self, requests: DataFrame, batch_id: str) -> bool:
        """Add hit counts from clean ``requests``, rewriting only the affected date partitions.

        Returns False without modifying the table if ``batch_id`` has already been merged.
        """
        with cached(count_daily_hits(requests, "endpoint")) as counts:
            return self._table.apply_once(
                self._spark, batch_id, lambda: self._merged(counts, batch_id)
            )

    def read(self) -> DataFrame:
        """Read the daily hits table."""
        return self._table.read(self._spark)

    def outcomes(self, batch_id: str) -> DataFrame:
        """Label each row as ``inserted``, ``updated`` or ``unchanged`` by the latest batch."""
        outcome = (
            F.when(F.col("inserted_by") == batch_id, "inserted")
            .when(F.col("updated_by") == batch_id, "updated")
            .otherwise("unchanged")
        )
        return self.read().select("date", "endpoint", "hits", outcome.alias("outcome"))

    def _merged(self, counts: DataFrame, batch_id: str) -> DataFrame:
        existing = self._table.read(self._spark, partitions_of(counts, "date"))
        is_matched = F.count("*") == 2
        return (
            existing.unionByName(counts, allowMissingColumns=True)
            .groupBy("date", "endpoint")
            .agg(
                F.sum("hits").alias("hits"),
                F.coalesce(F.max("inserted_by"), F.lit(batch_id)).alias("inserted_by"),
                F.when(is_matched, batch_id)
                .otherwise(F.max("updated_by"))
                .alias("updated_by"),
            )
        )
