"""Test log parsing on synthetic lines, most of them deliberately malformed."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.operators.parsing import (
    FIELDS,
    parse_lines_with_audit,
    parse_complete_lines,
    parse_lines,
)
from tests.support import make_log_line, make_lines_df, collect_tuples, format_log_time

VALID_LINE = make_log_line("a.example", 0, "/a", 200, 10)
VALID_FIELDS = dict(
    zip(FIELDS, ["a.example", format_log_time(0), "GET", "/a", "HTTP/1.1", 200, 10])
)
EMPTY_REQUEST_FIELDS = {"method": "", "endpoint": "", "protocol": ""}

# Maps each input line to the expected fields that differ from VALID_FIELDS.
CASES = {
    VALID_LINE: {},
    VALID_LINE.replace(" - - ", " - ann "): {},
    VALID_LINE.replace("a.example", "localhost"): {"host": ""},
    VALID_LINE.replace("a.example", "::1"): {"host": ""},
    VALID_LINE.replace("a.example", "a.b"): {"host": ""},
    VALID_LINE.replace("a.example", "..."): {"host": ""},
    VALID_LINE.replace("a.example", "...."): {"host": "...."},
    VALID_LINE.replace("a.example", "a.bc"): {"host": "a.bc"},
    "  " + VALID_LINE: {"host": ""},
    VALID_LINE.replace("-0500", "+0000"): {"time": ""},
    VALID_LINE.replace(":00 -", " -"): {"time": ""},
    VALID_LINE.replace("2024", "20x4"): {"time": ""},
    VALID_LINE.replace("04/Mar", "31/Xyz"): {"time": "31/Xyz/2024:00:00:00 -0500"},
    VALID_LINE.replace(" HTTP/1.1", ""): {"protocol": ""},
    VALID_LINE.replace("HTTP/1.1", "b"): {"protocol": "b"},
    VALID_LINE.replace("/a ", "/a b "): EMPTY_REQUEST_FIELDS,
    VALID_LINE.replace("/a ", " "): EMPTY_REQUEST_FIELDS,
    VALID_LINE.replace("/a ", '/"q" '): {"endpoint": '/"q"'},
    VALID_LINE.replace("/a ", "/a\u00a0b "): {"endpoint": "/a\u00a0b"},
    VALID_LINE.replace(" - - ", " - 123 "): {"status": 123},
    VALID_LINE.replace(" 200 ", " 9 "): {"status": None},
    VALID_LINE.removesuffix(" 10"): {"status": None, "content_size": 200},
    VALID_LINE.removesuffix("10") + "-": {"content_size": None},
    VALID_LINE + " ": {"content_size": None},
    VALID_LINE + "\u2028": {"content_size": None},
    VALID_LINE + ' "-" "agent/1.0"': {"content_size": None},
    VALID_LINE + "0" * 9: {"content_size": 10**10},
    VALID_LINE + "0" * 18: {"content_size": None},
    "": {
        "host": "",
        "time": "",
        **EMPTY_REQUEST_FIELDS,
        "status": None,
        "content_size": None,
    },
}


def reference_parse_line(text):
    """Parse a line by scanning its tokens, as a reference for the Spark parser."""
    parts = re.split(r"(\s+)", text, flags=re.ASCII)
    tokens = parts[::2]
    separators = [*parts[1::2], ""]
    numbers = [token if token.isascii() and token.isdigit() else "" for token in tokens]
    time_match = re.search(
        r"(?<=\[)\d\d/\w\w\w/\d{4}(:\d\d){3} -\d{4}(?=\])", text, re.ASCII
    )
    size = int(numbers[-1]) if len(tokens) > 1 and numbers[-1] else 2**63
    return (
        tokens[0] if separators[0] and "." in tokens[0][1:-2] else "",
        time_match.group() if time_match else "",
        *reference_parse_request(tokens, separators),
        next((int(number) for number in numbers[1:-1] if len(number) == 3), None),
        size if size < 2**63 else None,
    )


def reference_parse_request(tokens, separators):
    for first, separator, second, third in zip(
        tokens, separators, tokens[1:], [*tokens[2:], ""]
    ):
        method = first.partition('"')[2]
        if method and len(separator) == 1:
            if '"' in third:
                return method, second, third.rpartition('"')[0]
            if '"' in second[1:]:
                return method, second.rpartition('"')[0], ""
    return "", "", ""


def assert_split_matches_reference(spark, texts):
    lines = make_lines_df(spark, texts)
    expected = [
        (line_id, *reference_parse_line(text)) for line_id, text in enumerate(texts)
    ]
    assert collect_tuples(parse_lines(lines)) == expected
    complete_rows = [row for row in expected if all(row[1:6]) and row[6] is not None]
    assert collect_tuples(parse_complete_lines(lines)) == complete_rows


@pytest.fixture(scope="module")
def parsed_cases(spark):
    rows = parse_lines(make_lines_df(spark, CASES), keep_line=True).collect()
    return {row.value: {field: row[field] for field in FIELDS} for row in rows}


@pytest.mark.parametrize("text", CASES)
def test_fields_are_parsed_independently(parsed_cases, text):
    assert parsed_cases[text] == VALID_FIELDS | CASES[text]


def test_schema(spark):
    assert parse_lines(make_lines_df(spark, [])).dtypes == [
        ("line_id", "bigint"),
        *[
            (name, "string")
            for name in ("host", "time", "method", "endpoint", "protocol")
        ],
        ("status", "int"),
        ("content_size", "bigint"),
    ]


def test_fast_path_matches_reference_on_fuzzed_lines(spark):
    rng = random.Random(1)
    insertions = [
        "",
        *' \t\v".-+[]/7é',
        " 404 ",
        ' "x"',
        " 55",
        f"[{format_log_time(9)}]",
    ]
    texts = []
    for _ in range(20_000):
        text = VALID_LINE
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(insertions)
                + text[position + rng.randint(0, 2) :]
            )
        texts.append(text)
    assert_split_matches_reference(spark, texts)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(' \t"a.1/', max_size=16), min_size=30, max_size=60))
def test_arbitrary_text(spark, texts):
    assert_split_matches_reference(spark, texts)


def test_very_long_lines_are_not_truncated(spark):
    long_line = make_log_line(endpoint="/" + "a." * 100_000)
    assert_split_matches_reference(spark, [long_line, long_line[:-20], "a." * 100_000])


def test_positive_utc_offsets_are_opt_in(spark):
    positive_offset_line = make_log_line(time=format_log_time(0, "+0100"))
    lines = make_lines_df(spark, [positive_offset_line, positive_offset_line + " "])
    assert parse_complete_lines(lines).count() == 0
    assert parse_complete_lines(lines, any_offset=True).count() == 2


def test_audit_lists_missing_fields_in_order(spark):
    lines = make_lines_df(
        spark,
        [VALID_LINE, VALID_LINE + " ", " " + VALID_LINE.replace(" 200 ", " 2 "), ""],
    )
    missing = [row.missing for row in parse_lines_with_audit(lines).collect()]
    assert missing == [
        "",
        "",
        "host,status",
        "host,time,method,endpoint,protocol,status",
    ]
