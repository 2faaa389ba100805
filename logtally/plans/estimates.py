"""Approximate aggregations based on sketches."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators.cleaning import clean_lines
from logtally.reports import estimates
from logtally.sources.scratch import materialize
from logtally.sources.tables import log_lines, request_archive


def approx_daily_url_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct hosts per day and endpoint."""
    return estimates.estimate_daily_url_visitors(request_archive(spark, data_dir))


def approx_rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day unique visitors from materialized daily sketches."""
    sketches = estimates.build_daily_visitor_sketches(request_archive(spark, data_dir))
    return estimates.estimate_rolling_visitors(
        materialize(sketches, "visitor-sketches")
    )


def approx_heavy_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy hitters: hosts with at least 1% of that day's hits."""
    return estimates.find_heavy_hitter_hosts(request_archive(spark, data_dir))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of response size per day and status from raw lines."""
    return estimates.estimate_size_quantiles(clean_lines(log_lines(spark, data_dir)))
