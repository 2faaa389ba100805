"""Simulate the savings of a TTL cache in front of the site, using ``timed_requests``."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.clock import DAY, HOUR, MINUTE, seconds_to_date

_METRIC_COLUMNS = ("requests", "bytes", "saved_requests", "saved_bytes")
# Exceeds any timestamp difference plus any TTL, in seconds, so endpoint key ranges never overlap.
_ENDPOINT_SPACING = 1 << 40


def compute_cache_savings(
    requests: DataFrame, ttls: Sequence[int] = (MINUTE, HOUR, DAY)
) -> DataFrame:
    """Compute total and saved requests and bytes for successful GETs, per TTL and day.

    The ``lifetime`` column holds the TTL in seconds. All hosts share one unbounded cache. A request
    is a cache hit if it arrives less than one TTL after its endpoint's latest miss. Within a
    second, the largest response is processed first.

    Each miss depends on the previous one, so each endpoint is scanned in time order. Requests are
    pre-aggregated to one row per endpoint and second, so the time range bounds the row count of a
    hot endpoint. A task holds only one batch of those rows at a time.
    """
    if not ttls or min(ttls) < 1:
        raise ValueError("Each lifetime must be at least one second")
    per_second = (
        requests.filter("method = 'GET' AND status = 200")
        .groupBy("endpoint", "second")
        .agg(
            F.count("*").alias("requests"),
            F.sum("content_size").alias("bytes"),
            F.max("content_size").alias("largest"),
        )
        .repartition("endpoint")
        .sortWithinPartitions("endpoint", "second")
        .withColumn("date", seconds_to_date(F.col("second")))
    )

    # Nested so that it is pickled by value and executors do not need this package installed.
    def simulate_cache(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_endpoint = None
        expiry_by_ttl = dict.fromkeys(ttls, 0)
        for batch in batches:
            seconds = batch["second"].to_numpy()
            endpoint_ids = (
                batch["endpoint"]
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
            sort_keys = endpoint_ids * _ENDPOINT_SPACING + seconds
            is_same_endpoint = batch["endpoint"][0].as_py() == last_endpoint
            for ttl in expiry_by_ttl:
                next_miss_indices = np.searchsorted(sort_keys, sort_keys + ttl).tolist()
                is_miss = np.zeros(len(batch), dtype=bool)
                index = (
                    np.searchsorted(sort_keys, expiry_by_ttl[ttl])
                    if is_same_endpoint
                    else 0
                )
                while index < len(next_miss_indices):
                    is_miss[index], index = True, next_miss_indices[index]
                if is_miss.any():
                    expiry_by_ttl[ttl] = seconds[is_miss][-1] + ttl
                yield pa.record_batch(
                    {
                        "lifetime": np.full(len(batch), ttl, dtype=np.int32),
                        **{name: batch[name] for name in ("date", "requests", "bytes")},
                        "saved_requests": batch["requests"].to_numpy() - is_miss,
                        "saved_bytes": batch["bytes"]
                        - is_miss * batch["largest"].to_numpy(),
                    }
                )
            last_endpoint = batch["endpoint"][-1].as_py()

    schema = ", ".join(
        ["lifetime int", "date date", *(f"{name} bigint" for name in _METRIC_COLUMNS)]
    )
    per_day = per_second.mapInArrow(simulate_cache, schema).groupBy("lifetime", "date")
    return per_day.agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
