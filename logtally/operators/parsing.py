"""Parse raw log lines into fields.

The fields are defined in ``logtally.functions.fields``. Nearly all lines are well-formed and take
a fast path: one anchored match and a split on spaces. The rest fall back to a search per field.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions import fields
from logtally.operators.columns import with_column_once

TEXT_FIELDS = ("host", "time", "method", "endpoint", "protocol")
REQUIRED_FIELDS = (*TEXT_FIELDS, "status")
FIELDS = (*REQUIRED_FIELDS, "content_size")


def parse_lines(lines: DataFrame, *, keep_line: bool = False) -> DataFrame:
    """Parse the ``value`` column into the seven request fields, keeping every row.

    Other columns pass through. ``value`` is dropped unless ``keep_line`` is set.
    """
    return _drop_helper_columns(_split_fields(lines, any_offset=False), keep_line)


def parse_complete_lines(
    lines: DataFrame, *, keep_line: bool = False, any_offset: bool = False
) -> DataFrame:
    """Return the rows of ``parse_lines`` that have every required field.

    With ``any_offset``, timestamps with a positive UTC offset, such as ``+0100``, also match.
    """
    has_required_fields = F.col("_words").isNotNull() | is_complete()
    return _drop_helper_columns(
        _split_fields(lines, any_offset).filter(has_required_fields), keep_line
    )


def parse_lines_with_audit(lines: DataFrame, *, keep_line: bool = False) -> DataFrame:
    """Return the rows of ``parse_lines`` with their ``missing_fields`` in a ``missing`` column."""
    missing = F.when(F.col("_words").isNotNull(), "").otherwise(missing_fields())
    return _drop_helper_columns(
        _split_fields(lines, any_offset=False).withColumn("missing", missing), keep_line
    )


def missing_fields() -> Column:
    """Return the comma-separated names of null or empty required fields, or ``''`` if none."""
    missing_names = [
        F.when(F.expr(_missing_sql(field)), field) for field in REQUIRED_FIELDS
    ]
    return F.concat_ws(",", *missing_names)


def is_complete() -> Column:
    """Check whether a row has every required field; only ``content_size`` is optional."""
    return ~F.expr(" OR ".join(_missing_sql(field) for field in REQUIRED_FIELDS))


def _missing_sql(field: str) -> str:
    return (
        f"coalesce(`{field}`, '') = ''"
        if field in TEXT_FIELDS
        else f"`{field}` IS NULL"
    )


def _split_fields(lines: DataFrame, any_offset: bool) -> DataFrame:
    fallback_request = F.when(
        F.col("_words").isNull(), fields.find_request(F.col("value"))
    )
    return (
        with_column_once(lines, "_words", _tokenize_well_formed_line(any_offset))
        .withColumn("_request", fallback_request)
        .withColumns(_build_field_columns(any_offset))
    )


def _drop_helper_columns(parsed_df: DataFrame, keep_line: bool) -> DataFrame:
    parsed_df = parsed_df.drop("_words", "_request")
    return parsed_df if keep_line else parsed_df.drop("value")


@cache
def _tokenize_well_formed_line(any_offset: bool) -> Column:
    """Tokenize a line if positional parsing would match the per-field search; null otherwise."""
    sign = "[-+]" if any_offset else "-"
    well_formed_pattern = (
        rf"^(?=\S+?\.\S\S)\S+ - [-a-z]\w* \[{fields.LOCAL_TIMESTAMP_PATTERN} {sign}\d\d\d\d\] "
        r'"\w+ /\S* HTTP/\d\.\d" \d\d\d (?:\d{1,18}|-)(?: .*")?\z'
    )
    line = F.col("value")
    return F.when(line.rlike(well_formed_pattern), F.split(line, " "))


@cache
def _build_field_columns(any_offset: bool) -> dict[str, Column]:
    line = F.col("value")
    tokens = F.col("_words")
    request = F.col("_request")
    is_well_formed = tokens.isNotNull()
    ends_in_size = (F.size(tokens) == 10) & (tokens[9] != "-")
    fast_path_exprs = {
        "host": tokens[0],
        "time": F.concat(
            F.substring(tokens[3], 2, 20), F.lit(" "), F.substring(tokens[4], 1, 5)
        ),
        "method": F.substring_index(tokens[5], '"', -1),
        "endpoint": tokens[6],
        "protocol": F.substring(tokens[7], 1, 8),
        "status": tokens[8].cast("int"),
        "content_size": F.when(ends_in_size, tokens[9].cast("bigint")),
    }
    fallback_exprs = {
        "host": fields.find_host(line),
        "time": fields.extract_timestamp(line, any_offset),
        "method": request[0],
        "endpoint": request[1],
        "protocol": request[2],
        "status": fields.find_status(line),
        "content_size": fields.extract_content_size(line),
    }
    return {
        name: F.when(is_well_formed, fast_path_exprs[name]).otherwise(
            fallback_exprs[name]
        )
        for name in FIELDS
    }
