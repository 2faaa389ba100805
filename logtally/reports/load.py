"""Intraday server load reports over ``timed_requests``."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_to_interval,
    seconds_to_timestamp,
    seconds_to_date,
)
from logtally.operators.ranking import count_hits
from logtally.operators.timeline import assign_time_blocks

BILLING_SLOT_SECONDS = 5 * MINUTE
_SLOTS_PER_DAY = DAY // BILLING_SLOT_SECONDS
_P95_SLOT_RANK = math.ceil(0.95 * _SLOTS_PER_DAY)


def compute_hourly_traffic(requests: DataFrame) -> DataFrame:
    """Compute hits, distinct hosts and bytes for each day's 24 hours, zero-filling empty hours."""
    hour_start = F.col("hour_start")
    per_hour = (
        requests.groupBy(floor_to_interval(F.col("second"), HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct("host").alias("hosts"),
            F.sum("content_size").alias("bytes"),
        )
        .withColumns(
            {
                "date": seconds_to_date(hour_start),
                "hour": F.hour(seconds_to_timestamp(hour_start)),
            }
        )
    )
    hourly_entries = F.collect_list(
        F.struct("hour", F.struct("hits", "hosts", "bytes"))
    )
    return (
        per_hour.groupBy("date")
        .agg(F.map_from_entries(hourly_entries).alias("by_hour"))
        .selectExpr("*", "explode(sequence(0, 23)) AS hour")
        .selectExpr("date", "hour", "by_hour[hour] AS traffic")
        .select("date", "hour", "traffic.*")
        .fillna(0)
    )


def compute_daily_peaks(requests: DataFrame) -> DataFrame:
    """Compute each day's peak minute (earliest on ties), peak hits per second and billed bandwidth.

    ``p95_slot_bytes`` is the 95th percentile of the bytes sent in the day's five-minute slots,
    including slots with no traffic.
    """
    per_second = requests.groupBy("second").agg(
        F.count("*").alias("hits"), F.sum("content_size").alias("bytes")
    )
    # Each day now has at most 86,400 rows, so one shuffle by date covers all later aggregations.
    per_minute = (
        per_second.withColumn("date", seconds_to_date(F.col("second")))
        .repartition("date")
        .groupBy("date", floor_to_interval(F.col("second"), MINUTE).alias("minute"))
        .agg(
            F.sum("hits").alias("hits"),
            F.max("hits").alias("second_hits"),
            F.sum("bytes").alias("bytes"),
        )
    )
    per_slot = per_minute.groupBy(
        "date", floor_to_interval(F.col("minute"), BILLING_SLOT_SECONDS)
    ).agg(
        F.expr("max(struct(hits, -minute AS earliness, minute)) AS peak"),
        F.max("second_hits").alias("second_hits"),
        F.sum("bytes").alias("bytes"),
    )
    per_day = per_slot.groupBy("date").agg(
        F.max("peak").alias("peak"),
        F.max("second_hits").alias("peak_second_hits"),
        F.collect_list("bytes").alias("busy_slots"),
    )
    empty_slots = F.array_repeat(
        F.lit(0).cast("bigint"), _SLOTS_PER_DAY - F.size("busy_slots")
    )
    sorted_slot_bytes = F.sort_array(F.concat("busy_slots", empty_slots))
    return per_day.select(
        "date",
        seconds_to_timestamp(F.col("peak.minute")).alias("peak_minute"),
        F.col("peak.hits").alias("peak_minute_hits"),
        "peak_second_hits",
        F.element_at(sorted_slot_bytes, _P95_SLOT_RANK).alias("p95_slot_bytes"),
    )


def find_rate_limit_breaches(
    requests: DataFrame, limit: int = 20, window_seconds: int = MINUTE
) -> DataFrame:
    """Find each day's hosts that exceeded ``limit`` requests within a sliding window.

    A request's load is its host's request count over the ``window_seconds`` up to and including
    its own second. Windows can span midnight. ``over_limit`` counts the requests whose load
    exceeds the limit.
    """
    lookback = window_seconds - 1
    sliding_window = (
        Window.partitionBy("host", "block").orderBy("second").rangeBetween(-lookback, 0)
    )
    return (
        assign_time_blocks(
            count_hits(requests, "host", "second"), max(HOUR, window_seconds), lookback
        )
        .withColumn("load", F.sum("hits").over(sliding_window))
        .filter(~F.col("borrowed") & (F.col("load") > limit))
        .groupBy(seconds_to_date(F.col("second")).alias("date"), "host")
        .agg(
            F.sum("hits").alias("over_limit"),
            F.max("load").alias("peak_load"),
            seconds_to_timestamp(F.min("second")).alias("first_breach"),
        )
    )
