"""Helpers for working with DataFrame columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but avoid re-evaluating an expensive ``expr`` in downstream filters.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot push that filter below a generator, so ``expr`` is evaluated only once.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def add_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown and column pruning into ``df``, such as a shared aggregate.

    Spark reuses a shuffle only between branches with identical plans up to the exchange, but each
    branch would push down its own filters and projections. A generator prevents that.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that Spark treats it literally, including dots."""
    return "`" + name.replace("`", "``") + "`"
