"""Streaming alerts on parsed log fields, evaluated over ten-minute tumbling windows.

An alert has a count threshold and a rate threshold. Counts only increase, but late data can lower
the rate. Every window that meets the count threshold stays in the alert table, and ``active``
indicates whether it still meets the rate threshold, so consumers can detect retracted alerts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.clock import MINUTE, floor_to_interval, seconds_to_timestamp
from logtally.functions.requests import is_client_error, is_server_error
from logtally.functions.urls import extract_site_section
from logtally.operators.cleaning import timed_requests
from logtally.sinks.tables import BatchTable
from logtally.sources.filesystem import join_path
from logtally.streaming.base import ForeachBatchJob, get_latest_rows

ALERT_WINDOW_SECONDS = 10 * MINUTE


class AlertJob(ForeachBatchJob):
    """Base job that stores alert updates, keyed by window and ``key_col``."""

    def __init__(
        self, spark: SparkSession, folder: str, key_col: str, metrics_schema: str
    ) -> None:
        super().__init__(spark, folder)
        self._subject = key_col
        self._alerts = BatchTable(
            join_path(folder, "alerts"),
            f"window_start timestamp_ntz, {key_col} string, {metrics_schema}, active boolean",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.write_batch(batch_df, batch_id)

    def history(self) -> DataFrame:
        """Return the latest state of every alert that met the count threshold, active or not."""
        return get_latest_rows(
            self._alerts.read(self.spark), "window_start", self._subject
        )

    def result(self) -> DataFrame:
        """Return the active alerts."""
        return self.history().filter("active").drop("active")


class ErrorAlerts(AlertJob):
    """Alerts on site sections whose 5xx count and rate reach ``min_errors`` and ``min_share``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_errors: int = 2,
        min_share: float = 0.25,
    ) -> None:
        super().__init__(spark, folder, "section", "hits bigint, errors bigint")
        self._min_errors = min_errors
        self._min_share = min_share

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            timed_requests(stream_df)
            .groupBy(
                _window_start_col(),
                extract_site_section(F.col("endpoint")).alias("section"),
            )
            .agg(
                F.count("*").alias("hits"),
                F.count_if(is_server_error()).alias("errors"),
            )
            .filter(F.col("errors") >= self._min_errors)
            .withColumn("active", F.col("errors") / F.col("hits") >= self._min_share)
        )


class ScannerAlerts(AlertJob):
    """Alerts on hosts that appear to be scanning URLs.

    A host must receive 4xx responses on at least ``min_probed`` distinct endpoints and have a 4xx
    rate of at least ``min_share``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_probed: int = 10,
        min_share: float = 0.5,
    ) -> None:
        super().__init__(
            spark, folder, "host", "hits bigint, refused bigint, probed bigint"
        )
        self._min_probed = min_probed
        self._min_share = min_share

    def changes(self, stream_df: DataFrame) -> DataFrame:
        requests = timed_requests(stream_df).select(
            _window_start_col(), "host", "endpoint", is_client_error().alias("refused")
        )
        # Streaming does not support distinct counts, so union in deduplicated 4xx rows to count.
        distinct_probes = requests.filter("refused").drop("refused").dropDuplicates()
        return (
            requests.drop("endpoint")
            .unionByName(distinct_probes, allowMissingColumns=True)
            .groupBy("window_start", "host")
            .agg(
                F.count("refused").alias("hits"),
                F.count_if("refused").alias("refused"),
                F.count("endpoint").alias("probed"),
            )
            .filter(F.col("probed") >= self._min_probed)
            .withColumn("active", F.col("refused") / F.col("hits") >= self._min_share)
        )


def _window_start_col() -> Column:
    return seconds_to_timestamp(
        floor_to_interval(F.col("second"), ALERT_WINDOW_SECONDS)
    ).alias("window_start")
