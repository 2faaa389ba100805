"""Maintain a version history for each URL, using response size to detect content changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.operators.cleaning import get_dated_requests
from logtally.operators.ranking import count_hits
from logtally.sinks.tables import UpsertTable

_SCHEMA = (
    "endpoint string, version int, content_size bigint, valid_from date, valid_to date, "
    "hits bigint, last_seen date, state string"
)
_OPEN_PARTITION = "open"


def filter_full_downloads(requests: DataFrame) -> DataFrame:
    """Return the dated requests whose response size is the full content size."""
    return get_dated_requests(requests).filter(
        "method = 'GET' AND status = 200 AND content_size > 0"
    )


class UrlVersions:
    """SCD Type 2 history of each endpoint, versioned by its daily modal response size.

    The modal size is the most frequent size that day, with ties going to the largest. Days without
    requests do not close a version, and reverting to an earlier size creates a new one. An update
    reads and rewrites only the open versions; those it closes go to their own immutable partition.
    """

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self._spark = spark
        self._table = UpsertTable(str(table_path), _SCHEMA, partition_by="state")

    def update(self, requests: DataFrame, batch_id: str) -> bool:
        """Merge clean ``requests`` for new dates, unless ``batch_id`` has already been applied.

        Raises:
            ValueError: A download is dated on or before the latest date in the history.
        """
        return self._table.apply_once(
            self._spark, batch_id, lambda: self._continued(requests, batch_id)
        )

    def read(self) -> DataFrame:
        """Return each version's number, size, hits and date range (``valid_to`` is exclusive)."""
        return self._table.read(self._spark).drop("last_seen", "state")

    def _continued(self, requests: DataFrame, batch_id: str) -> DataFrame:
        open_versions = self._table.read(self._spark, [_OPEN_PARTITION])
        downloads = filter_full_downloads(requests)
        latest_date = open_versions.agg(F.max("last_seen")).first()[0]
        if latest_date and not downloads.filter(F.col("date") <= latest_date).isEmpty():
            raise ValueError(f"The history already covers the days up to {latest_date}")

        # Window partitions are small: each endpoint has its open version plus one row per new day.
        window = Window.partitionBy("endpoint").orderBy("valid_from")
        size_changed = F.col("content_size") != F.lag("content_size").over(window)
        base_version = F.coalesce(F.first("version").over(window), F.lit(1))
        return (
            open_versions.unionByName(
                _compute_daily_size_modes(downloads), allowMissingColumns=True
            )
            .withColumn("changed", size_changed)
            .withColumn(
                "version",
                (base_version + F.count_if("changed").over(window)).cast("int"),
            )
            .groupBy("endpoint", "version", "content_size")
            .agg(
                F.min("valid_from").alias("valid_from"),
                F.sum("hits").alias("hits"),
                F.max("last_seen").alias("last_seen"),
            )
            .withColumn("valid_to", F.lead("valid_from").over(window))
            .withColumn(
                "state",
                F.when(F.isnull("valid_to"), _OPEN_PARTITION).otherwise(
                    f"closed-{batch_id}"
                ),
            )
        )


def _compute_daily_size_modes(downloads: DataFrame) -> DataFrame:
    return (
        count_hits(downloads, "endpoint", "date", "content_size")
        .groupBy("endpoint", F.col("date").alias("valid_from"))
        .agg(
            F.expr("max((hits, content_size)).content_size AS content_size"),
            F.sum("hits").alias("hits"),
        )
        .withColumn("last_seen", F.col("valid_from"))
    )
