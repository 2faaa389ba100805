"""Quarantine the lines rejected during cleaning so they can be inspected or repaired."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from logtally.jobs.loading import ReconciliationError
from logtally.operators.cleaning import clean_lines
from logtally.operators.parsing import FIELDS, parse_lines_with_audit
from logtally.sources.filesystem import join_path
from logtally.sources.scratch import save_table

logger = logging.getLogger(__name__)


class QuarantineResult(NamedTuple):
    """The stored valid and rejected tables, which together account for every input line."""

    requests: DataFrame
    rejected: DataFrame


def quarantine_lines(lines: DataFrame, folder: str) -> QuarantineResult:
    """Split ``lines`` into new ``requests`` and ``rejected`` tables under ``folder``.

    Rejected rows keep their input columns, plus a ``missing`` column listing the missing fields.

    Raises:
        ReconciliationError: The two tables' row counts do not sum to the input row count.
    """
    observation = Observation()
    observed_lines = lines.observe(observation, F.count("*").alias("lines"))
    incomplete = (
        parse_lines_with_audit(observed_lines, keep_line=True)
        .filter("missing <> ''")
        .drop(*FIELDS)
    )
    rejected = save_table(incomplete, join_path(folder, "rejected"))
    requests = save_table(clean_lines(lines), join_path(folder, "requests"))

    input_count = observation.get["lines"]
    valid_count = requests.count()
    rejected_count = rejected.count()
    if valid_count + rejected_count != input_count:
        raise ReconciliationError(
            f"Of {input_count} lines, {valid_count} were kept and {rejected_count} rejected"
        )
    logger.info("%d of %d lines quarantined in %s", rejected_count, input_count, folder)
    return QuarantineResult(requests, rejected)
