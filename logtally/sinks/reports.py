"""Write reports to the console or to CSV."""

import re
import sys
from collections.abc import Sequence
from typing import TextIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from logtally.sources.filesystem import escape_glob, list_file_names, list_folder_names

# Use RFC 4180 quoting for spreadsheet compatibility: the quote is the only escape character, and
# values are not trimmed.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Entries Spark creates in a CSV output directory, including leftovers from failed writes.
_REPORT_ENTRY_PATTERN = re.compile(r"part-.*\.csv|_SUCCESS|_temporary|__magic.*")


def print_metrics(metrics: object) -> None:
    """Print run metrics to stderr, keeping them separate from report output."""
    print(metrics, file=sys.stderr)


def print_report(report: DataFrame, out: TextIO | None = None) -> None:
    """Print the header and all rows in order, tab-separated and without truncation.

    Ties can make a report arbitrarily long, so rows are fetched one partition at a time.
    """
    print(*report.columns, sep="\t", file=out)
    for row in report.toLocalIterator(prefetchPartitions=True):
        print(
            *("NULL" if value is None else value for value in row), sep="\t", file=out
        )


def write_csv_report(
    report: DataFrame, path: str, sort_cols: Sequence[Column], single_file: bool = True
) -> None:
    """Write ``report`` to ``path`` as CSV sorted by ``sort_cols``, overwriting any previous report.

    If ``single_file`` is false, part files are written in parallel and named in sort order.

    Raises:
        FileExistsError: ``path`` contains something other than a report. It is left unchanged.
    """
    _check_safe_to_overwrite(report.sparkSession, path)
    if single_file:
        sorted_report = report.repartition(1).sortWithinPartitions(*sort_cols)
    else:
        sorted_report = report.orderBy(*sort_cols)
    sorted_report.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv_report(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a report written by ``write_csv_report``."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .csv(escape_glob(path), mode="FAILFAST")
    )


def _check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    for name in (*list_file_names(spark, path), *list_folder_names(spark, path)):
        if not _REPORT_ENTRY_PATTERN.fullmatch(name):
            raise FileExistsError(f"{path} is not an earlier report: it holds {name}")
