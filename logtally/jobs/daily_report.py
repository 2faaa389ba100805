"""Report each day's top hosts or URLs from a folder of gzipped logs."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.cleaning import clean_lines, with_date
from logtally.operators.parsing import parse_lines_with_audit
from logtally.operators.quality import CleaningSummary, summarize_counts
from logtally.operators.ranking import (
    validate_top_k,
    count_hits,
    count_daily_hits,
    report_sort_order,
    top_rows,
)
from logtally.sinks.reports import (
    print_metrics,
    print_report,
    read_csv_report,
    write_csv_report,
)
from logtally.sources.filesystem import join_path
from logtally.sources.logs import read_logs
from logtally.sources.scratch import cached, checkpoint, new_scratch_path

logger = logging.getLogger(__name__)

# The column that each kind of report ranks.
REPORT_KEYS = {"hosts": "host", "urls": "endpoint"}
OUTPUTS = ("console", "csv")


@dataclass(frozen=True)
class ReportResult:
    """The report rows, the cleaning metrics and the CSV output path, if any."""

    report: DataFrame
    cleaning: CleaningSummary
    path: str | None = None


def run_report(
    spark: SparkSession,
    log_folder: str,
    kind: str,
    k: int,
    output: str = "console",
    report_folder: str | None = None,
    single_file: bool = True,
    spread: int | None = None,
) -> ReportResult:
    """Report each day's ``k`` highest hit counts over all logs in a folder, including ties.

    The logs are scanned once: a single aggregation counts hits for valid lines and missing fields
    for rejected lines. Cleaning metrics are printed to stderr. Each day's top counts are also
    computed only once, and stored in the session's shared scratch folder.

    Args:
        spark: The Spark session.
        log_folder: The folder containing the ``*.gz`` log files.
        kind: ``hosts`` or ``urls``.
        k: The number of distinct hit counts to keep per day.
        output: ``console`` prints the report; ``csv`` saves it as ``top<k><kind>perday.csv``,
            overwriting any existing report of that name.
        report_folder: The output folder for the CSV report. Defaults to ``log_folder``.
        single_file: Whether to write the CSV report as a single file.
        spread: The number of parsing tasks, for input dominated by a few large files.

    Raises:
        ValueError: An argument is invalid. Raised before any data is read.
        NoLogsError: The folder contains no log files.
    """
    validate_top_k(k)
    if kind not in REPORT_KEYS:
        raise ValueError(
            f"The kind of report must be one of {list(REPORT_KEYS)}, not {kind!r}"
        )
    if output not in OUTPUTS:
        raise ValueError(f"The output must be one of {list(OUTPUTS)}, not {output!r}")

    key = REPORT_KEYS[kind]
    levels_path = new_scratch_path(spark, "levels")
    with cached(_count_lines(read_logs(spark, log_folder, spread), key)) as line_counts:
        cleaning_summary = summarize_counts(line_counts, F.col("hits"))
        print_metrics(cleaning_summary)
        hits = line_counts.filter("missing = ''").drop("missing")
        top_hits = top_rows(hits, ["date"], k, levels_path=levels_path)
        if output == "console":
            report = checkpoint(top_hits.orderBy(report_sort_order(key)))
            print_report(report)
            return ReportResult(report, cleaning_summary)
        path = join_path(report_folder or log_folder, f"top{k}{kind}perday.csv")
        write_csv_report(top_hits, path, report_sort_order(key), single_file)
        return ReportResult(
            read_csv_report(spark, path, top_hits.schema), cleaning_summary, path
        )


@contextmanager
def cached_requests(spark: SparkSession, log_folder: str) -> Iterator[DataFrame]:
    """Load and cache the folder's cleaned requests for reuse across queries.

    They are persisted in executor memory and on disk until the ``with`` block exits.
    """
    with cached(
        clean_lines(read_logs(spark, log_folder).drop("file_name"))
    ) as requests:
        logger.info("%s: keeping %d requests", log_folder, requests.count())
        yield requests


def build_all_reports(requests: DataFrame, k: int) -> DataFrame:
    """Build all reports as one table with columns ``report``, ``date``, ``name`` and ``hits``.

    The result is eagerly checkpointed to shared storage, so it outlives the ``requests`` cache.
    """
    counts = [
        count_daily_hits(requests, key).select(
            F.lit(kind).alias("report"), "date", F.col(key).alias("name"), "hits"
        )
        for kind, key in REPORT_KEYS.items()
    ]
    levels_path = new_scratch_path(requests.sparkSession, "levels")
    # Spark does not reuse shuffles downstream of cached requests, so cache the counts to avoid
    # recomputing them in each ranking step.
    with cached(reduce(DataFrame.unionByName, counts)) as hits:
        return checkpoint(
            top_rows(hits, ["report", "date"], k, levels_path=levels_path)
        )


def _count_lines(lines: DataFrame, key: str) -> DataFrame:
    """Count valid lines by date and ``key``, and rejected lines by their ``missing`` fields."""
    is_valid = F.col("missing") == ""
    group_cols = [F.when(is_valid, F.col(name)).alias(name) for name in ("date", key)]
    return count_hits(with_date(parse_lines_with_audit(lines)), "missing", *group_cols)
