"""Recover quarantined lines that are valid but use a format the cleaning step rejects."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.fields import extract_timestamp
from logtally.functions.hosts import is_ipv6_address
from logtally.jobs.loading import ReconciliationError
from logtally.jobs.quarantine import QuarantineResult
from logtally.operators.cleaning import fill_missing, with_date
from logtally.operators.columns import add_optimizer_barrier
from logtally.operators.parsing import is_complete, parse_lines
from logtally.sources.filesystem import join_path
from logtally.sources.scratch import save_table

logger = logging.getLogger(__name__)

NO_PROTOCOL = "(none)"


def repair_lines(rejected: DataFrame, output_dir: str) -> QuarantineResult:
    """Split quarantined lines into new ``requests`` and ``rejected`` tables under ``output_dir``.

    Three repairs are applied, alone or in combination: accept an IPv6 host, accept a positive UTC
    offset, and default the protocol to ``(none)`` when a request has only a method and an endpoint.
    Repairs only fill missing fields and never overwrite parsed values. Lines that are complete
    after repair become clean requests, with the filled fields listed in ``repaired``. All other
    lines remain quarantined, unchanged.

    Raises:
        ReconciliationError: The output row counts do not sum to the row count of ``rejected``.
    """
    lines = add_optimizer_barrier(_apply_repairs(parse_lines(rejected, keep_line=True)))
    complete = with_date(fill_missing(lines.filter(is_complete()), "content_size"))
    columns = complete.drop("value", "missing", "repaired").columns
    requests = save_table(
        complete.select(*columns, "repaired"), join_path(output_dir, "requests")
    )
    incomplete = lines.filter(~is_complete()).select(rejected.columns)
    remaining = save_table(incomplete, join_path(output_dir, "rejected"))

    input_count = rejected.count()
    recovered_count = requests.count()
    remaining_count = remaining.count()
    if recovered_count + remaining_count != input_count:
        raise ReconciliationError(
            f"Of {input_count} lines, {recovered_count} were recovered and {remaining_count} left"
        )
    logger.info(
        "%d of %d quarantined lines recovered in %s",
        recovered_count,
        input_count,
        output_dir,
    )
    return QuarantineResult(requests, remaining)


def _apply_repairs(parsed: DataFrame) -> DataFrame:
    first_token = F.regexp_extract("value", r"^(\S++)\s", 1)
    is_simple_request = F.col("method").rlike(r"^[A-Za-z]++\z") & ~F.col(
        "endpoint"
    ).startswith("HTTP/")
    fallbacks = {
        "host": F.when(is_ipv6_address(first_token), first_token),
        "time": extract_timestamp(F.col("value"), any_offset=True),
        "protocol": F.when(is_simple_request, NO_PROTOCOL),
    }
    missing_fields = F.concat_ws(
        ",", *(F.when(F.col(name) == "", name) for name in fallbacks)
    )
    filled = {
        name: F.coalesce(F.nullif(name, F.lit("")), fallback)
        for name, fallback in fallbacks.items()
    }
    return parsed.withColumns(filled | {"repaired": missing_fields})
