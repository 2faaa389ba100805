"""Sessionize each host's ``timed_requests`` using an inactivity gap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.clock import MINUTE, floor_to_interval, seconds_to_timestamp
from logtally.operators.columns import add_optimizer_barrier
from logtally.operators.joins import lookup_join
from logtally.operators.timeline import with_run_number, span_bounds_aggs

SESSION_GAP_SECONDS = 30 * MINUTE


def sessionize_requests(
    requests: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per session. A session ends after more than ``gap`` seconds of inactivity.

    Sessions can span midnight. A proxy's session can cause heavy skew, so requests are never
    collected per session; endpoints are counted with a distinct aggregation instead.
    """
    endpoint_fragments = add_optimizer_barrier(
        requests.groupBy("host", _slot_col(gap), "endpoint").agg(*_session_aggs())
    )
    merge_aggs = [agg.alias(name) for name, agg in _totals().items()]
    return (
        with_session_number(endpoint_fragments, gap)
        .groupBy("host", "session_number")
        .agg(*merge_aggs, F.count_distinct("endpoint").alias("endpoints"))
        .select(
            "host",
            *session_timestamp_cols(),
            "session_number",
            "hits",
            "endpoints",
            "bytes"
        )
    )


def with_session_number(
    partial_fragments: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Add ``session_number``, starting at 1 for each host, to partial session fragments."""
    fragments = partial_fragments.groupBy("host", "slot").agg(*span_bounds_aggs())
    session_numbers = with_run_number(fragments, ["host"], gap).selectExpr(
        "host", "slot", "int(run) AS session_number"
    )
    return lookup_join(partial_fragments, session_numbers, ["host", "slot"])


def build_session_fragments(
    requests: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute the ``first`` and ``last`` second, hits and bytes per host and ``gap``-second slot.

    A host's requests within one slot always share a session, so these fragments are sufficient
    for sessionization. Their count per host is bounded by the time range, regardless of traffic.
    """
    return requests.groupBy("host", _slot_col(gap)).agg(*_session_aggs())


def merge_session_fragments(
    fragments: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each host's fragments or sessions that overlap or are at most ``gap`` seconds apart."""
    by_session = with_run_number(fragments, ["host"], gap).groupBy("host", "run")
    return by_session.agg(*[agg.alias(name) for name, agg in _totals().items()]).drop(
        "run"
    )


def session_timestamp_cols() -> list[Column]:
    """Return ``first`` and ``last`` as the timestamps ``session_start`` and ``session_end``."""
    return [
        seconds_to_timestamp(F.col("first")).alias("session_start"),
        seconds_to_timestamp(F.col("last")).alias("session_end"),
    ]


def _slot_col(gap: int) -> Column:
    return floor_to_interval(F.col("second"), gap).alias("slot")


def _session_aggs() -> list[Column]:
    return [
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        F.count("*").alias("hits"),
        F.sum("content_size").alias("bytes"),
    ]


def _totals() -> dict[str, Column]:
    """Return the aggregations that merge fragments into a session, keyed by column name."""
    return {
        "first": F.min("first"),
        "last": F.max("last"),
        "hits": F.sum("hits"),
        "bytes": F.sum("bytes"),
    }
