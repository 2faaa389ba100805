"""Aggregate cleaned requests by date, method, directory and file type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.requests import is_client_error, is_server_error
from logtally.functions.urls import extract_file_extension, extract_url_path
from logtally.operators.percentiles import compute_exact_percentiles

SUBTOTAL_COLUMNS = ("date", "method", "status")


def compute_daily_summary(requests: DataFrame) -> DataFrame:
    """Compute daily hits, distinct hosts and endpoints, bytes, and counts by status category."""
    status = F.col("status")
    daily_totals = requests.groupBy("date").agg(
        F.count("*").alias("hits"),
        F.count_distinct("host").alias("hosts"),
        F.count_distinct("endpoint").alias("endpoints"),
        F.sum("content_size").alias("bytes"),
        F.count_if(status.between(300, 399) & (status != 304)).alias("redirects"),
        F.count_if(status == 304).alias("not_modified"),
        F.count_if(is_client_error()).alias("client_errors"),
        F.count_if(is_server_error()).alias("server_errors"),
    )
    return daily_totals.withColumn(
        "error_share", F.expr("(client_errors + server_errors) / hits")
    )


def compute_subtotals(requests: DataFrame) -> DataFrame:
    """Compute hits, distinct hosts and bytes over a cube of date, method and status.

    ``grouped_by`` names the grouping set (``total`` for the grand total), which distinguishes null
    dates from subtotals. Requests are pre-aggregated per host because the cube expands rows 8x.
    """
    dimension_labels = [
        F.when(F.grouping(name) == 0, name) for name in SUBTOTAL_COLUMNS
    ]
    grouping_label = F.when(
        F.grouping_id() == 2 ** len(SUBTOTAL_COLUMNS) - 1, "total"
    ).otherwise(F.concat_ws(",", *dimension_labels))
    return (
        _aggregate_per_host(requests, *SUBTOTAL_COLUMNS)
        .cube(*SUBTOTAL_COLUMNS)
        .agg(grouping_label.alias("grouped_by"), *_host_rollup_aggs())
        .select("grouped_by", *SUBTOTAL_COLUMNS, "hits", "hosts", "bytes")
    )


def compute_directory_totals(requests: DataFrame) -> DataFrame:
    """Compute hits, distinct hosts and bytes per directory, including its subdirectories.

    ``/a/b/c.html`` counts toward ``/``, ``/a/`` and ``/a/b/``. Paths are not normalized, and those
    without a leading slash are excluded.
    """
    parent_dir = F.regexp_extract(extract_url_path(F.col("endpoint")), "(?s)^.*/", 0)
    absolute_path_requests = requests.filter(
        F.col("endpoint").startswith("/")
    ).withColumn("folder", parent_dir)
    return (
        _aggregate_per_host(absolute_path_requests, "folder")
        .withColumn(
            "depth", F.expr("explode(sequence(0, size(split(folder, '/')) - 2))")
        )
        .withColumn(
            "directory", F.expr("substring_index(folder, '/', depth + 1) || '/'")
        )
        .groupBy("directory", "depth")
        .agg(*_host_rollup_aggs())
    )


def compute_size_percentiles(requests: DataFrame) -> DataFrame:
    """Compute the exact p50, p95 and p99 of HTTP 200 response sizes per file type."""
    ok_requests = requests.filter("status = 200").withColumn(
        "file_type", extract_file_extension(F.col("endpoint"))
    )
    return compute_exact_percentiles(
        ok_requests, "file_type", "content_size", [50, 95, 99]
    ).withColumnsRenamed({"count": "hits", "sum": "bytes", "max": "max_size"})


def _aggregate_per_host(requests: DataFrame, *keys: str) -> DataFrame:
    return requests.groupBy(*keys, "host").agg(
        F.count("*").alias("hits"), F.sum("content_size").alias("bytes")
    )


def _host_rollup_aggs() -> list[Column]:
    return [
        F.sum("hits").alias("hits"),
        F.count_distinct("host").alias("hosts"),
        F.sum("bytes").alias("bytes"),
    ]
