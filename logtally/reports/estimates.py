"""Approximate aggregations using mergeable sketches, for when exact ones would shuffle too much.

Each task emits one bounded-size sketch per group, regardless of input cardinality.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.operators.cleaning import get_dated_requests

# 2**14 HyperLogLog buckets: at most 16 KiB and a standard error of 0.8%; less for small counts.
_HLL_BUCKET_BITS = 14
# A KLL sketch of this size has a normalized rank error of about 0.1%.
_KLL_SKETCH_K = 2048


def estimate_daily_url_visitors(requests: DataFrame) -> DataFrame:
    """Return exact ``hits`` and approximate distinct ``visitors`` per day and endpoint."""
    return requests.groupBy("date", "endpoint").agg(
        F.count("*").alias("hits"),
        F.least(F.hll_sketch_estimate(_host_sketch_agg()), F.count("*")).alias(
            "visitors"
        ),
    )


def build_daily_visitor_sketches(requests: DataFrame) -> DataFrame:
    """Build a daily HLL ``sketch`` of hosts to store for ``estimate_rolling_visitors``."""
    return (
        get_dated_requests(requests)
        .groupBy("date")
        .agg(_host_sketch_agg().alias("sketch"))
    )


def estimate_rolling_visitors(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct hosts in the N days ending on each sketch date, as ``visitors_<N>d``."""
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
    )

    def estimate_visitors(days: int) -> Column:
        merged_sketch = F.hll_union_agg(F.when(F.col("age") < days, F.col("sketch")))
        return F.hll_sketch_estimate(merged_sketch).alias(f"visitors_{days}d")

    return (
        exploded.groupBy(F.date_add("date", "age").alias("date"))
        .agg(
            F.min("age").alias("newest"),
            *[estimate_visitors(days) for days in window_days],
        )
        .filter("newest = 0")
        .drop("newest")
    )


def find_heavy_hitter_hosts(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find hosts with at least ``min_share`` of a day's hits, using a frequent-items sketch.

    All qualifying hosts are returned, and none with less than half that share. The sketch is sized
    to keep the error in ``estimated_hits`` below 25% of ``min_share * day_hits``, so 75% of that
    value is a safe threshold.
    """
    num_candidates = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    per_day = requests.groupBy("date").agg(
        F.expr(
            f"approx_top_k(host, {num_candidates}, {max_items_tracked}) AS frequent"
        ),
        F.count("*").alias("day_hits"),
    )
    candidates = per_day.selectExpr(
        "date", "inline(frequent) AS (host, estimated_hits)", "day_hits"
    )
    return candidates.filter(
        F.col("estimated_hits") >= F.col("day_hits") * (0.75 * min_share)
    )


def estimate_size_quantiles(
    requests: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return exact ``hits`` and approximate response size percentiles ``p<N>`` per day and status.

    Every estimate is a size that occurs in its group.
    """
    sketches = requests.groupBy("date", "status").agg(
        F.count("*").alias("hits"),
        F.kll_sketch_agg_bigint("content_size", _KLL_SKETCH_K).alias("sketch"),
    )
    quantiles = {
        f"p{percentile}": F.kll_sketch_get_quantile_bigint(
            "sketch", F.lit(percentile / 100)
        )
        for percentile in percentiles
    }
    return sketches.withColumns(quantiles).drop("sketch")


def _host_sketch_agg() -> Column:
    # Hash the host first because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64("host"), _HLL_BUCKET_BITS)
