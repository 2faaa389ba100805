"""New host, returning host and retention reports. Requests with a null date are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.clock import week_start
from logtally.operators.cleaning import get_dated_requests


def count_new_and_returning_hosts(requests: DataFrame) -> DataFrame:
    """Count new, returning and cumulative distinct hosts per day."""
    daily_counts = (
        _get_active_periods(requests, F.col("date"))
        .groupBy(F.col("period").alias("date"))
        .agg(
            F.count("*").alias("hosts"),
            F.expr("count_if(period = first_period) AS new_hosts"),
        )
    )
    # There is only one row per day, so an unpartitioned window is safe for the running total.
    return daily_counts.withColumns(
        {
            "returning_hosts": F.col("hosts") - F.col("new_hosts"),
            "hosts_so_far": F.sum("new_hosts").over(Window.orderBy("date")),
        }
    )


def compute_weekly_retention(requests: DataFrame) -> DataFrame:
    """Compute the count and share of hosts first seen in ``cohort_week`` active ``weeks_later``."""
    weekly_counts = (
        _get_active_periods(requests, week_start(F.col("date")))
        .groupBy(
            F.col("first_period").alias("cohort_week"),
            (F.datediff("period", "first_period") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("hosts"))
    )
    # The whole cohort is active in its first week, so the maximum count is the cohort size.
    cohort_size = F.max("hosts").over(Window.partitionBy("cohort_week"))
    return weekly_counts.withColumn("cohort_hosts", cohort_size).withColumn(
        "retention", F.col("hosts") / F.col("cohort_hosts")
    )


def _get_active_periods(requests: DataFrame, period: Column) -> DataFrame:
    """Return one row per host and active ``period``, with the host's ``first_period``."""
    host_periods = (
        get_dated_requests(requests).select("host", period.alias("period")).distinct()
    )
    return host_periods.withColumn(
        "first_period", F.min("period").over(Window.partitionBy("host"))
    )
