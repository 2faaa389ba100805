"""Resolve "304 Not Modified" revisit records in a web archive to full responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.frames import materialize_stage
from logtally.llm.warc import normalize_url
from logtally.operators.joins import lookup_join

# Headers that a 304 response may update (RFC 9110, section 15.4.5). Excludes hop-by-hop headers
# and those that describe the bytes of the stored payload.
PERMITTED_HEADERS = (
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_IS_FULL_RESPONSE = (
    "record_type = 'response' AND status = 200 AND truncated IS NOT TRUE"
)
_IS_NOT_MODIFIED = (
    "record_type = 'revisit' AND endswith(profile, '/server-not-modified')"
)


def resolve_revisits(
    captures: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Match each not-modified revisit with the latest earlier full response for its canonical URL.

    A full response has status 200 and is not truncated. It must be strictly earlier; timestamp
    ties are broken by the greatest record id. Captures without an absolute URL or a timestamp
    never match. Duplicate revisits each produce a row, while duplicate responses are
    deduplicated. Other columns are ignored. Payloads are shuffled once, after the as-of join.

    Args:
        captures: Rows as returned by ``warc.parse_records``.
        permitted_headers: The revisit headers that override those of the response.

    Returns:
        One row per revisit: ``record_id``, ``url``, ``canonical_url``, ``captured_at``, the match
        as ``response_id`` and ``response_at``, and ``outcome``. The outcome is ``no_response``;
        ``changed`` if the validators differ; ``unverified`` if there is no common validator; or
        ``resolved``. The merged ``headers`` and ``payload`` are set only for resolved revisits.
    """
    metadata = captures.filter(f"{_IS_FULL_RESPONSE} OR {_IS_NOT_MODIFIED}").select(
        "record_type",
        "record_id",
        "url",
        normalize_url(F.col("url")).alias("canonical_url"),
        "captured_at",
        "payload_digest",
        F.coalesce("headers", F.array()).alias("headers"),
        _capture_key().alias("key"),
    )
    metadata = materialize_stage(metadata, "captures")
    revisits = metadata.filter("record_type = 'revisit'").drop("key")
    matched = lookup_join(
        revisits,
        _find_latest_responses(metadata),
        ["canonical_url", "captured_at"],
        "left",
    )
    validated = matched.withColumn("outcome", _validation_outcome())

    is_resolved = F.col("outcome") == "resolved"
    results = validated.select(
        "record_id",
        "url",
        "canonical_url",
        "captured_at",
        "outcome",
        F.col("response.record_id").alias("response_id"),
        F.col("response.captured_at").alias("response_at"),
        F.when(is_resolved, _merge_headers(permitted_headers)).alias("headers"),
        F.when(is_resolved, F.col("response.key")).alias("key"),
    )
    return _with_payloads(results, metadata, captures.filter(_IS_FULL_RESPONSE))


def _with_payloads(
    revisits: DataFrame, metadata: DataFrame, responses: DataFrame
) -> DataFrame:
    """Replace ``key`` with its ``payload``, deduplicating only responses with non-unique keys."""
    payloads = responses.select(_capture_key().alias("key"), "payload")
    duplicate_keys = (
        metadata.filter("record_type = 'response'")
        .groupBy("key")
        .count()
        .filter("count > 1")
    )
    deduped_payloads = lookup_join(
        payloads, duplicate_keys, ["key"], "left_semi"
    ).dropDuplicates(["key"])
    revisits = materialize_stage(
        lookup_join(revisits, duplicate_keys, ["key"], "left"), "revisits"
    )
    unique_key_rows = lookup_join(
        revisits.filter("count IS NULL"), payloads, ["key"], "left"
    )
    duplicate_key_rows = lookup_join(
        revisits.filter("count IS NOT NULL"), deduped_payloads, ["key"]
    )
    return unique_key_rows.unionByName(duplicate_key_rows).drop("key", "count")


def _capture_key() -> Column:
    return F.xxhash64("record_id", "url", "captured_at")


def _find_latest_responses(metadata: DataFrame) -> DataFrame:
    """Return the latest earlier ``response`` for each URL and timestamp that has a revisit.

    Timestamps are bucketed by hour to limit skew from frequently captured URLs, so a window holds
    either one hour's timestamps or one row per hour. Each timestamp uses the latest earlier
    response in its own hour, falling back to previous hours.
    """
    response = F.struct("captured_at", "record_id", "key", "payload_digest", "headers")
    by_timestamp = (
        metadata.filter("canonical_url IS NOT NULL AND captured_at IS NOT NULL")
        .groupBy("canonical_url", "captured_at")
        .agg(
            F.max(F.when(F.col("record_type") == "response", response)).alias("own"),
            F.expr("any(record_type = 'revisit') AS revisited"),
        )
        .withColumn("hour", F.floor(F.unix_seconds("captured_at") / 3600))
    )

    def get_previous_response(partition_cols: list[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.last("own", True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    bucket_cols = ["canonical_url", "hour"]
    by_hour = by_timestamp.groupBy(*bucket_cols).agg(
        F.max("own").alias("own"), F.expr("any(revisited) AS used")
    )
    prior_hour_matches = by_hour.withColumn(
        "carried", get_previous_response(["canonical_url"], "hour")
    ).filter("used")
    same_hour_matches = by_timestamp.withColumn(
        "nearby", get_previous_response(bucket_cols, "captured_at")
    ).filter("revisited")
    return lookup_join(
        same_hour_matches,
        prior_hour_matches.select(*bucket_cols, "carried"),
        bucket_cols,
    ).select(
        "canonical_url",
        "captured_at",
        F.coalesce("nearby", "carried").alias("response"),
    )


def _get_header_value(headers_col: str, name: str) -> Column:
    return F.get(
        F.filter(headers_col, lambda header: F.lower(header["name"]) == name), 0
    )["value"]


def _validation_outcome() -> Column:
    """Compare the strongest validator that both captures have: digest, ETag, then Last-Modified.

    A weak revisit ETag matches a strong or weak one of the same value, but a strong ETag matches
    only a strong one (RFC 9111, section 4.3.4).
    """
    new_etag, old_etag = (
        _get_header_value(column, "etag") for column in ("headers", "response.headers")
    )
    validators_match = F.coalesce(
        F.col("payload_digest") == F.col("response.payload_digest"),
        (new_etag == old_etag) | (new_etag == F.concat(F.lit("W/"), old_etag)),
        _get_header_value("headers", "last-modified")
        == _get_header_value("response.headers", "last-modified"),
    )
    return (
        F.when(F.isnull("response"), "no_response")
        .when(validators_match, "resolved")
        .when(~validators_match, "changed")
        .otherwise("unverified")
    )


def _merge_headers(permitted_headers: Sequence[str]) -> Column:
    names = [name.lower() for name in permitted_headers]
    updates = F.filter("headers", lambda header: F.lower(header["name"]).isin(names))

    def has_no_update(old: Column) -> Column:
        return ~F.exists(
            updates, lambda new: F.lower(new["name"]) == F.lower(old["name"])
        )

    return F.concat(F.filter("response.headers", has_no_update), updates)
