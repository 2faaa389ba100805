"""Export requests for external analysts, without host names, query strings or rare paths."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.urls import extract_url_path
from logtally.jobs.loading import ReconciliationError
from logtally.operators.joins import lookup_join
from logtally.sources.scratch import materialize, save_table

RARE_PATH = "(rare)"

_HASH_BLOCK_BYTES = 64


def export_requests(
    requests: DataFrame, path: str, secret: str, min_hosts: int = 5
) -> DataFrame:
    """Write one pseudonymized row per cleaned request to a new table at ``path`` and return it.

    ``visitor`` replaces the host with an HMAC-SHA-256 of date and host. This preserves daily
    visitor counts, while hosts cannot be identified or tracked across days without ``secret``. The
    secret is not stored, but keys derived from it appear in the query plan, so restrict access to
    Spark's event logs. The ``path`` column is the endpoint without query string and fragment, or
    ``(rare)`` if fewer than ``min_hosts`` distinct hosts ever requested it.

    Raises:
        ValueError: The secret is empty.
        ReconciliationError: Daily hit or visitor counts differ between the input and the export.
    """
    if not secret:
        raise ValueError("Pseudonyms need a secret")
    with_path = requests.withColumn(
        "path", F.substring_index(extract_url_path(F.col("endpoint")), "#", 1)
    )
    host_counts = with_path.groupBy("path").agg(F.count_distinct("host").alias("hosts"))
    common_paths = materialize(
        host_counts.filter(F.col("hosts") >= min_hosts), "common-paths"
    )
    visitor_key = F.expr("coalesce(string(date), '') || ' ' || host")
    pseudonymized = lookup_join(with_path, common_paths, ["path"], "left").select(
        "date",
        _hmac(secret.encode(), visitor_key).alias("visitor"),
        "method",
        F.when(F.isnull("hosts"), RARE_PATH).otherwise(F.col("path")).alias("path"),
        "protocol",
        "status",
        "content_size",
    )
    export = save_table(pseudonymized, path)
    if _collect_daily_metrics(export, "visitor") != _collect_daily_metrics(
        requests, "host"
    ):
        raise ReconciliationError(
            f"The export in {path} changes a day's hits or visitors"
        )
    return export


def _hmac(key: bytes, message: Column) -> Column:
    """Compute the hex-encoded HMAC-SHA-256 (RFC 2104) of ``message``."""
    key = hashlib.sha256(key).digest() if len(key) > _HASH_BLOCK_BYTES else key
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key.ljust(_HASH_BLOCK_BYTES, b"\0")))
        for pad in (0x36, 0x5C)
    )
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_digest), 256)


def _collect_daily_metrics(df: DataFrame, visitor_col: str) -> set[tuple]:
    metrics = df.groupBy("date").agg(F.count("*"), F.count_distinct(visitor_col))
    return set(map(tuple, metrics.collect()))
