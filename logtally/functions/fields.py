"""Extract fields from a Common Log Format line.

    host ident user [dd/Mon/yyyy:HH:mm:ss -zzzz] "METHOD endpoint PROTOCOL" status size

Each function searches the whole line independently and takes the leftmost match, so a malformed
line still yields its intact fields. Missing string fields are ``''``; missing numeric fields are
null. A *token* is a sequence of characters without ASCII whitespace.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.functions.hosts import normalize_host

# Regex patterns for the log fields. Quantifiers are possessive wherever backtracking cannot
# produce a match, which keeps matching fast on long, truncated lines.
LOCAL_TIMESTAMP_PATTERN = r"\d\d/\w\w\w/\d\d\d\d:\d\d:\d\d:\d\d"
HOST_PATTERN = r"^(?=\S+?\.\S\S)(\S++)\s"
TIME_PATTERN = rf"\[({LOCAL_TIMESTAMP_PATTERN} -\d\d\d\d)\]"
ANY_OFFSET_TIME_PATTERN = rf"\[({LOCAL_TIMESTAMP_PATTERN} [-+]\d\d\d\d)\]"
REQUEST_PATTERN = r'"(\S++\s(?:\S++\s++\S*|\S+))"'
STATUS_PATTERN = r"\s(\d{3})\s"
SIZE_PATTERN = r"\s(\d++)\z"
REFERRER_AUTHORITY_PATTERN = r'" \d{3} \S++ "(?i:https?)://([^/?#"\s]++)[/?#"]'


def find_host(line: Column) -> Column:
    """Extract the leading token if it has a dot with at least one character before, two after."""
    return F.regexp_extract(line, HOST_PATTERN, 1)


def extract_timestamp(line: Column, any_offset: bool = False) -> Column:
    """Extract the bracketed timestamp. Its offset must be negative unless ``any_offset`` is set."""
    return F.regexp_extract(
        line, ANY_OFFSET_TIME_PATTERN if any_offset else TIME_PATTERN, 1
    )


def find_request(line: Column) -> Column:
    """Extract the quoted request as a three-element array: method, endpoint and protocol."""
    tokens = F.split(F.regexp_extract(line, REQUEST_PATTERN, 1), r"\s+")
    return F.slice(F.concat(tokens, F.array_repeat(F.lit(""), 2)), 1, 3)


def find_status(line: Column) -> Column:
    """Extract the first three-digit token surrounded by whitespace, without a range check."""
    return _extract_number(line, STATUS_PATTERN, "int")


def extract_content_size(line: Column) -> Column:
    """Extract the all-digit token at the end of the line; null if it overflows a bigint."""
    return _extract_number(line, SIZE_PATTERN, "bigint")


def extract_referrer_host(line: Column) -> Column:
    """Extract the normalized HTTP(S) referrer host from a Combined Log Format line.

    User, password and port are stripped. An IPv6 address keeps its brackets.
    """
    host_port = F.substring_index(
        F.regexp_extract(line, REFERRER_AUTHORITY_PATTERN, 1), "@", -1
    )
    return normalize_host(F.regexp_replace(host_port, r":\d*+\z", ""))


def _extract_number(line: Column, pattern: str, data_type: str) -> Column:
    # A failing try_cast throws and catches an exception, which costs more than parsing the
    # whole line. Missing sizes are common, so a non-match must yield null rather than ''.
    return F.get(F.regexp_extract_all(line, F.lit(pattern), 1), 0).try_cast(data_type)
