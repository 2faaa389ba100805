"""CLI for the daily report: ``python -m logtally hosts --top 3 --logs FOLDER``."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from logtally.jobs.daily_report import REPORT_KEYS, run_report
from logtally.jobs.delivery import deliver_logs
from logtally.sources.logs import NoLogsError

logger = logging.getLogger("logtally")


def main(argv: Sequence[str] | None = None) -> int:
    """Parse ``argv``, run the requested report and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)

    builder = SparkSession.builder.appName("logtally").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    if args.fetch:
        deliver_logs(spark, args.fetch, args.logs)
    output = "csv" if args.csv else "console"
    try:
        result = run_report(
            spark,
            args.logs,
            args.kind,
            args.top,
            output,
            args.reports,
            spread=args.spread,
        )
    except NoLogsError as error:
        logger.error("%s", error)
        return 1
    if result.path:
        logger.info("Report saved in %s", result.path)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "logtally", description="Rank each day's hosts or URLs."
    )
    add = parser.add_argument
    add("kind", choices=REPORT_KEYS, help="what to rank")
    add(
        "--top",
        type=_positive_int,
        required=True,
        metavar="K",
        help="distinct hit counts per day",
    )
    add(
        "--logs", required=True, metavar="FOLDER", help="the folder of *.gz access logs"
    )
    add(
        "--fetch",
        action="append",
        metavar="URL",
        help="first copy this log into the folder",
    )
    add("--csv", action="store_true", help="save the report instead of printing it")
    add(
        "--reports", metavar="FOLDER", help="where to save it (default: the log folder)"
    )
    add(
        "--spread",
        type=_positive_int,
        metavar="TASKS",
        help="parse a few large logs in so many tasks",
    )
    return parser


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"must be a whole number of at least 1, not {text}"
        )
    return int(text)


if __name__ == "__main__":
    sys.exit(main())
