"""Process events in time order without shuffling all of a hot key's events into one task.

Events are bucketed into time blocks, and windows are partitioned by key *and* block. Only the few
events near a block boundary are combined with those of other blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.clock import MINUTE, floor_to_interval


def assign_time_blocks(events: DataFrame, width: int, lookback: int) -> DataFrame:
    """Add ``block``, replicating events so each block includes the preceding ``lookback`` seconds.

    ``events`` needs a ``second`` column. Replicated rows are flagged as ``borrowed``; drop them
    after applying the window function.
    """
    if lookback > width:
        raise ValueError("A block must be at least as long as the lookback")
    first_block = floor_to_interval(F.col("second"), width)
    last_block = floor_to_interval(F.col("second") + lookback, width)
    exploded = events.withColumn(
        "block", F.explode(F.sequence(first_block, last_block, F.lit(width)))
    )
    return exploded.withColumn("borrowed", F.col("block") > F.col("second"))


def with_neighbours(
    events: DataFrame, key: str, order_cols: Sequence[str], max_gap: int
) -> DataFrame:
    """Add each event's ``previous`` and ``next`` event of the same key.

    Args:
        events: One row per key and distinct value of ``order_cols``.
        key: The column to partition events by.
        order_cols: The columns to order each key's events by, starting with ``second``.
        max_gap: A neighbour more than this many seconds away is set to null.

    Returns:
        ``events`` with the two neighbours as structs of ``order_cols``.
    """
    event = F.struct(*order_cols)
    block_window = Window.partitionBy(key, "block").orderBy(*order_cols)
    neighbours = {
        "previous": F.lag(event).over(block_window),
        "next": F.lead(event).over(block_window),
    }
    # The first and last event of each minute still lack a neighbour after the first window pass.
    # Move them to a shared null block for a second pass; it holds at most two rows per minute.
    return (
        events.withColumn("block", floor_to_interval(F.col("second"), MINUTE))
        .withColumns(neighbours)
        .withColumn(
            "block", F.expr("if(previous IS NULL OR next IS NULL, NULL, block)")
        )
        .withColumns(
            {name: F.coalesce(name, expr) for name, expr in neighbours.items()}
        )
        .withColumns(
            {
                name: F.expr(
                    f"if(abs({name}.second - second) <= {max_gap}, {name}, NULL)"
                )
                for name in neighbours
            }
        )
        .drop("block")
    )


def with_run_number(spans: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Add ``run``, which numbers each key's runs of spans from 1 in time order (gaps and islands).

    A span is the interval from ``first`` to ``last``, and extends a run if it starts at most
    ``max_gap`` after the run's end; spans may overlap. All spans of a key go to one task, so
    pre-aggregate events to one span per time bucket: the time range then bounds the partition size.
    """
    key_window = Window.partitionBy(*keys).orderBy("first", "last")
    prev_max_end = F.max("last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.coalesce(F.col("first") - prev_max_end > max_gap, F.lit(True))
    numbered = spans.withColumn("_opens", is_run_start).withColumn(
        "run", F.count_if("_opens").over(key_window)
    )
    return numbered.drop("_opens")


def span_bounds_aggs() -> list[Column]:
    """Return aggregate expressions for the ``first`` and ``last`` bounds of a group of spans."""
    return [F.min("first").alias("first"), F.max("last").alias("last")]
