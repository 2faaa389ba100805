"""Mix data sources using weights that vary over the course of training.

A *schedule* is a column that maps each ``source`` to an array of two or more weights, evenly
spaced from the start of training (0) to its end (1) and linearly interpolated. Its integral
determines the source's share of the mix, and its cumulative integral is the demand for the source's
words so far. Each document is scheduled at the time when cumulative demand reaches its midpoint.

All logic runs as Spark SQL expressions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.frames import materialize_stage, unique_column_name
from logtally.operators.joins import lookup_join

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Compute each source's running total in 2 ** _BUCKET_BITS buckets, each small enough for one task.
_BUCKET_BITS = 12


def schedule_from_weights(weights: Mapping[str, Sequence[float]]) -> Column:
    """Build a schedule from per-source weights. Unlisted and null sources are excluded."""
    if any(
        len(source_weights) < 2 or min(source_weights) < 0
        for source_weights in weights.values()
    ):
        raise ValueError("Each source needs two or more weights, none of them negative")
    arrays = [
        F.lit([float(weight) for weight in source_weights])
        for source_weights in weights.values()
    ]
    weights_by_source = F.map_from_arrays(F.lit(list(weights)), F.array(*arrays))
    return F.try_element_at(weights_by_source, F.col("source"))


def annealing_schedule() -> Column:
    """Build a schedule that anneals linearly from skewed to uniform weights.

    Mean weights cycle through 1, 2, 3 across sources sorted by name, nulls last. Sources with
    higher weights dominate at the start of training.
    """
    mean_weight = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % 3 + 1.0
    return F.array(2 * mean_weight - 1.5, F.lit(1.5))


def plan_mix(
    docs: DataFrame,
    schedule: Column,
    total_words: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document appears in training, without shuffling its text.

    The ``total_words`` budget (by default, all words in ``docs``) is allocated to sources by
    weight. Each source is capped at ``max_epochs`` times its size, and the excess is redistributed.
    A source is read for whole epochs, in an order determined by ``seed``, followed by a partial
    epoch that ends within half a document of its target. The plan does not depend on the order or
    partitioning of ``docs``.

    A null source is treated as a separate source. Null or blank texts have size 0 and are never
    selected. Duplicate rows all count, and are included or excluded together.

    Returns:
        One row per input row, with ``doc_id``, ``source``, ``size`` in words, the source's
        ``source_size`` and ``target``, ``taken`` (words selected, including repeats), and
        ``positions`` (the training position of each occurrence, from 0 to 1).
    """
    plan_df = _build_plan(docs, schedule, total_words, max_epochs, seed)
    return plan_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        "positions",
    )


def mix_sources(
    docs: DataFrame,
    schedule: Column,
    total_words: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return one row of ``docs`` per occurrence in ``plan_mix``, range-sorted by position."""
    key_col = unique_column_name(docs, "key")
    positions_col = unique_column_name(docs, "positions")
    plan_df = _build_plan(docs, schedule, total_words, max_epochs, seed).filter(
        "size(positions) > 0"
    )
    plan_df = materialize_stage(
        plan_df.select(
            F.col("key").alias(key_col), F.col("positions").alias(positions_col)
        ),
        "mix",
    )
    mixed_df = docs.join(plan_df, _row_key(seed) == F.col(key_col)).withColumn(
        positions_col, F.explode(positions_col)
    )
    return mixed_df.orderBy(positions_col, key_col).drop(key_col, positions_col)


def _row_key(seed: int) -> Column:
    """Return a seeded row hash, used as both the join key and the sort key within a source."""
    return F.xxhash64(F.lit(seed), "doc_id", "source", F.isnull("source"), "text")


def _build_plan(
    docs: DataFrame,
    schedule: Column,
    total_words: int | None,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("bigint")
    sizes_df = docs.select(
        "doc_id", "source", _row_key(seed).alias("key"), word_count.alias("size")
    )
    sizes_df = sizes_df.groupBy(*sizes_df.columns).agg(F.count("*").alias("rows"))
    sizes_df = materialize_stage(
        sizes_df.withColumn("words", F.expr("size * rows")), "sizes"
    )
    targets_df = materialize_stage(
        _compute_source_targets(sizes_df, schedule, total_words, max_epochs), "targets"
    )
    offsets_df = materialize_stage(_with_word_offsets(sizes_df), "queue")

    plan_df = lookup_join(offsets_df, targets_df, ["source"])
    plan_df = lookup_join(
        plan_df, _find_partial_epoch_cutoffs(plan_df), ["source"], "left"
    )
    # The document's word offset in each full epoch, then in the partial epoch if it is included.
    epoch_offsets = F.expr(
        "array_compact(array_append(array_repeat(before, int(epochs)), "
        "CASE WHEN before + words <= rest THEN before WHEN key = last_key THEN cut END))"
    )

    def compute_position(offset: Column, epoch: Column) -> Column:
        midpoint = epoch * F.col("source_size") + offset + F.col("words") / 2
        return _time_at_demand_share(F.least(midpoint / F.col("target"), F.lit(1.0)))

    positions = F.when(
        F.col("size") > 0, F.transform(epoch_offsets, compute_position)
    ).otherwise(F.array())
    return plan_df.withColumn("positions", positions)


def _compute_source_targets(
    sizes_df: DataFrame, schedule: Column, total_words: int | None, max_epochs: int
) -> DataFrame:
    """Compute each source's ``weights``, cumulative ``demand`` and ``target`` word count.

    Uses weighted water-filling: targets grow in proportion to the weights, up to each source's cap.
    Sources are sorted by how soon they saturate. Each gives a candidate level, assuming all earlier
    sources are capped, and the true level is the maximum of these candidates.
    """
    sources_df = (
        sizes_df.groupBy("source")
        .agg(F.sum("words").alias("source_size"))
        .withColumn(
            "weights", F.coalesce(schedule.cast("array<double>"), F.lit([0.0, 0.0]))
        )
        .selectExpr(
            "*",
            "aggregate(sequence(1, size(weights) - 1), array(0D), (sums, i) -> "
            "array_append(sums, sums[i - 1] + (weights[i - 1] + weights[i]) / 2)) AS demand",
        )
    )
    weight = F.array_max("demand") / (F.size("weights") - 1)
    cap = F.col("source_size") * max_epochs
    saturation_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source"
    )
    capped_words = F.sum(cap).over(saturation_window) - cap
    remaining_weight = (
        F.sum(weight).over(Window.partitionBy())
        - F.sum(weight).over(saturation_window)
        + weight
    )
    budget = (
        F.sum("source_size").over(Window.partitionBy())
        if total_words is None
        else total_words
    )
    level = F.when(weight > 0, (budget - capped_words) / remaining_weight)
    max_level = F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(0.0))
    return (
        sources_df.withColumn("level", level)
        .withColumn("target", F.least(cap, weight * max_level))
        .withColumn("epochs", F.expr("floor(target / greatest(source_size, 1))"))
        .withColumn("rest", F.expr("target - epochs * source_size"))
    )


def _with_word_offsets(sizes_df: DataFrame) -> DataFrame:
    """Add ``before``, the total word count of rows with the same source and a smaller key."""
    bucketed_df = sizes_df.withColumn("lane", F.shiftright("key", 64 - _BUCKET_BITS))
    buckets_df = bucketed_df.groupBy("source", "lane").agg(
        F.sum("words").alias("words")
    )
    buckets_df = buckets_df.selectExpr(
        "source",
        "lane",
        "sum(words) OVER (PARTITION BY source ORDER BY lane) - words AS start",
    )
    offset_in_bucket = F.expr(
        "sum(words) OVER (PARTITION BY source, lane ORDER BY key) - words"
    )
    joined_df = lookup_join(bucketed_df, buckets_df, ["source", "lane"])
    return joined_df.withColumn("before", F.col("start") + offset_in_bucket).drop(
        "lane", "start"
    )


def _find_partial_epoch_cutoffs(plan_df: DataFrame) -> DataFrame:
    """Find the cutoff and final document of each source's partial epoch.

    ``cut`` is the offset of the first document that does not fit. ``last_key`` identifies the
    remaining document that brings the total closest to the target, if any reduces the gap.
    """
    overflow_df = plan_df.filter("words > 0 AND before + words > rest")
    cutoffs_df = overflow_df.groupBy("source").agg(F.min("before").alias("cut"))
    return (
        lookup_join(overflow_df, cutoffs_df, ["source"])
        .filter("words < 2 * (rest - cut)")
        .groupBy("source", "cut")
        .agg(F.expr("min_by(key, (abs(cut + words - rest), key)) AS last_key"))
    )


def _time_at_demand_share(share: Column) -> Column:
    """Return the training time at which a source reaches ``share`` of its total demand.

    Cumulative demand is quadratic between consecutive weights.
    """
    demand = F.col("demand")
    weights = F.col("weights")
    target_demand = share * F.array_max(demand)
    segment = F.greatest(
        F.size(F.filter(demand, lambda x: x < target_demand)) - 1, F.lit(0)
    )
    start_weight = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    remaining = target_demand - demand[segment]
    weight_at_target = F.sqrt(
        F.greatest(start_weight * start_weight + 2 * slope * remaining, F.lit(0.0))
    )
    return (
        segment
        + F.least(
            F.try_divide(2 * remaining, start_weight + weight_at_target), F.lit(1.0)
        )
    ) / (F.size(weights) - 1)
