"""Streaming host and session tables, to which each micro-batch writes only the changed rows."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.clock import DAY, seconds_to_timestamp, seconds_to_date
from logtally.operators.cleaning import timed_requests, with_second
from logtally.operators.parsing import parse_complete_lines
from logtally.reports.sessions import (
    SESSION_GAP_SECONDS,
    merge_session_fragments,
    session_timestamp_cols,
    build_session_fragments,
)
from logtally.sinks.tables import BatchTable, PartitionedTable, partitions_of
from logtally.sources.filesystem import escape_glob, exists, join_path, touch
from logtally.sources.scratch import cached
from logtally.streaming.base import ForeachBatchJob, get_latest_rows

_SESSION_COLUMNS = ("host", "first", "last", "hits", "bytes")


class NewHosts(ForeachBatchJob):
    """Track the hosts in a stream of log lines that do not appear in ``known``.

    Args:
        spark: The Spark session.
        folder: Directory for the checkpoint and the output table.
        known: Any DataFrame with a ``host`` column. It is read only on the job's first start, to
            seed the streaming state.
    """

    def __init__(self, spark: SparkSession, folder: str, known: DataFrame) -> None:
        super().__init__(spark, folder)
        self._known = known
        self._register = BatchTable(
            join_path(folder, "register"),
            "host string, first_seen timestamp_ntz, last_seen timestamp_ntz, hits bigint",
        )

    def changes(self, df: DataFrame) -> DataFrame:
        requests_df = with_second(parse_complete_lines(df)).selectExpr(
            "host", "second", "false AS known"
        )
        return (
            requests_df.unionByName(self._known_hosts(), allowMissingColumns=True)
            .groupBy("host")
            .agg(
                seconds_to_timestamp(F.min("second")).alias("first_seen"),
                seconds_to_timestamp(F.max("second")).alias("last_seen"),
                F.count("*").alias("hits"),
                F.bool_or("known").alias("known"),
            )
            .filter("NOT known")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._register.write_batch(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return each new host's hit count and its first and last valid timestamps, if any."""
        return get_latest_rows(self._register.read(self.spark), "host")

    def _known_hosts(self) -> DataFrame:
        """Return a stream that emits all known hosts in its first micro-batch."""
        path = join_path(self.folder, "known")
        if not exists(self.spark, join_path(path, "_SUCCESS")):
            self._known.select("host").distinct().write.mode("append").parquet(path)
            touch(self.spark, join_path(path, "_SUCCESS"))
        hosts_df = self.spark.readStream.schema("host string").parquet(
            escape_glob(path)
        )
        return hosts_df.selectExpr("host", "true AS known")


class HostSessions(ForeachBatchJob):
    """Sessionize a stream of parsed log fields by host; late requests extend and merge sessions.

    Each batch writes new sessions with a ``sign`` of 1 and retracts those they replace with -1.
    Sessions are partitioned by end date, and those longer than a day go to the null partition. A
    batch therefore only needs that partition and the dates near its own, however late it arrives.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: int = SESSION_GAP_SECONDS
    ) -> None:
        super().__init__(spark, folder)
        self._gap = gap
        self._sessions = PartitionedTable(
            join_path(folder, "sessions"),
            "host string, first bigint, last bigint, hits bigint, bytes bigint, sign bigint, "
            "date date, batch_id bigint",
            ("date", "batch_id"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            build_session_fragments(timed_requests(batch_df), self._gap).drop("slot")
        ) as fragments_df:
            nearby_df = self._sessions.read(
                self.spark, self._days_in_reach(fragments_df)
            )
            history_df = nearby_df.filter(F.col("batch_id") < batch_id)
            existing_df = _apply_retractions(
                history_df.join(fragments_df, "host", "left_semi")
            ).drop("sign")
            merged_df = merge_session_fragments(
                existing_df.unionByName(fragments_df), self._gap
            ).withColumn("sign", F.lit(1))
            changelog_df = merged_df.unionByName(
                existing_df.withColumn("sign", F.lit(-1))
            )
            partition_cols = {
                "date": _partition_date_col(),
                "batch_id": F.lit(batch_id),
            }
            self._sessions.replace_partitions(
                _apply_retractions(changelog_df).withColumns(partition_cols)
            )

    def result(self) -> DataFrame:
        """Return the host, start and end timestamps, hits and bytes of each open or closed session."""
        sessions_df = _apply_retractions(self._sessions.read(self.spark))
        return sessions_df.select("host", *session_timestamp_cols(), "hits", "bytes")

    def _days_in_reach(self, fragments_df: DataFrame) -> list[datetime.date | None]:
        date_bounds = seconds_to_date(F.col("first") - self._gap), seconds_to_date(
            F.col("last") + self._gap + DAY
        )
        dates_df = fragments_df.select(
            F.explode(F.sequence(*date_bounds)).alias("date")
        )
        return [None, *partitions_of(dates_df, "date")]


def _apply_retractions(changelog_df: DataFrame) -> DataFrame:
    """Sum ``sign`` per session and drop the sessions that net to zero."""
    return (
        changelog_df.groupBy(*_SESSION_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign <> 0")
    )


def _partition_date_col() -> Column:
    return F.when(F.col("last") - F.col("first") <= DAY, seconds_to_date(F.col("last")))
