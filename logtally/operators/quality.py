"""Data quality metrics for the cleaning step."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.operators.columns import quote_identifier
from logtally.operators.parsing import FIELDS, is_complete, missing_fields


@dataclass(frozen=True)
class CleaningSummary:
    """Row counts before and after cleaning, and missing value counts per field."""

    rows_in: int
    rows_kept: int
    missing: dict[str, int]

    @property
    def rows_dropped(self) -> int:
        return self.rows_in - self.rows_kept

    def __str__(self) -> str:
        missing = ", ".join(f"{field} {count}" for field, count in self.missing.items())
        return (
            f"{self.rows_in} rows before cleaning, {self.rows_kept} after, "
            f"{self.rows_dropped} dropped; missing values: {missing}"
        )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row with the null count of each column, keeping the column names."""
    null_counts = [
        F.count_if(F.col(quote_identifier(name)).isNull()).alias(name)
        for name in df.columns
    ]
    return df.agg(*null_counts)


def audit_row_counts(parsed_df: DataFrame) -> DataFrame:
    """Return one row with ``rows_in``, ``rows_kept`` and ``rows_dropped`` for the cleaning step."""
    counts = parsed_df.agg(
        F.count("*").alias("rows_in"), F.count_if(is_complete()).alias("rows_kept")
    )
    return counts.withColumn("rows_dropped", F.col("rows_in") - F.col("rows_kept"))


def summarize_cleaning(parsed_df: DataFrame) -> CleaningSummary:
    """Compute the cleaning summary for ``parsed_df`` in a single pass."""
    return summarize_counts(
        parsed_df.select(missing_fields().alias("missing")), F.lit(1)
    )


def summarize_counts(counts: DataFrame, row_count: Column) -> CleaningSummary:
    """Build a cleaning summary from a table whose ``missing`` column holds ``missing_fields``.

    Each row represents ``row_count`` input rows, so a job can derive these metrics from an
    existing aggregation. At most 64 rows are collected, one per subset of the required fields.
    """
    totals = dict(counts.groupBy("missing").agg(F.sum(row_count)).collect())
    return CleaningSummary(
        rows_in=sum(totals.values()),
        rows_kept=totals.get("", 0),
        missing={
            field: sum(
                count
                for missing_names, count in totals.items()
                if field in missing_names.split(",")
            )
            for field in FIELDS
        },
    )
