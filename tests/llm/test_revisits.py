"""Tests for reading WARC files and resolving revisits. All records, including malformed ones, are synthetic."""

import datetime
import gzip
import random
import re

import pytest
from pyspark.sql import functions as F

from logtally.llm.revisits import resolve_revisits
from logtally.llm.warc import normalize_url, parse_records, read_warc
from tests.llm.support import collect_dicts, with_extra_columns
from tests.support import get_executed_plan, make_df

URL = "http://a.example/"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
ETAG_HEADER = 'ETag: "1"'


def make_warc_record(record_id, seconds, status, *headers, url=URL, body=b"", extra=()):
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
    captured_at = datetime.datetime(2024, 1, 1) + datetime.timedelta(seconds=seconds)
    warc_headers = [
        "WARC/1.1",
        *extra,
        f"WARC-Type: {'revisit' if status == 304 else 'response'}",
        f"WARC-Record-ID: {record_id}",
        f"warc-target-uri: <{url}>",
        f"WARC-Date: {captured_at.isoformat()}Z",
        f"WARC-Profile: {REVISIT_PROFILE}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + block + b"\r\n\r\n"


def make_captures_df(spark, records):
    return parse_records(
        make_df(spark, [(record,) for record in records], "record binary")
    )


def collect_resolved_records(spark, records):
    return {
        row["record_id"]: row
        for row in collect_dicts(resolve_revisits(make_captures_df(spark, records)))
    }


def test_read_warc_preserves_payload_bytes(spark, tmp_path):
    bodies = [b"", b"\xff\x00\r\n\r\nWARC/1.1\r\n", bytes(range(256)) * 20_000]
    records = [
        make_warc_record(n, 0.5, 200, "A: é", " more", "B:", body=body)
        for n, body in enumerate(bodies)
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "index.cdx").write_text("not an archive")
    rows = collect_dicts(read_warc(spark, str(tmp_path)))
    assert sorted(row["payload"] for row in rows) == sorted(bodies * 2)
    assert rows[0]["headers"] == [
        {"name": "A", "value": "é more"},
        {"name": "B", "value": ""},
    ]
    assert rows[0]["captured_at"] == datetime.datetime(
        2024, 1, 1, 0, 0, 0, 500_000, datetime.UTC
    )


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("a", 0, 200, body=b"0123456789")[:-9]
    )
    with pytest.raises(Exception, match="Damaged WARC record"):
        read_warc(spark, str(tmp_path)).collect()


def test_normalizes_urls(spark):
    expected = {
        "HTTP://ann:x@A.Example.:80?b=2&utm_source=x&a=1#top": "http://a.example/?a=1&b=2",
        "https://a.example:443/Path/?": "https://a.example/Path/",
        "https://a.example:80/x": "https://a.example:80/x",
        "http://[::1]:8080": "http://[::1]:8080/",
        "/relative": None,
        None: None,
    }
    urls_df = make_df(spark, [(url,) for url in expected], "url string")
    assert (
        dict(urls_df.select("url", normalize_url(F.col("url"))).collect()) == expected
    )


def test_revisit_matches_latest_prior_full_response(spark):
    rng = random.Random(0)
    visits = [
        (rng.randrange(40) * 1200, f"r{n:03}", rng.choice([200, 304, 304, 404]), path)
        for n, path in enumerate(
            rng.choices("abcdefgh", [20, 5, 1, 1, 1, 1, 1, 1], k=500)
        )
    ]
    records = [
        make_warc_record(record_id, ts, status, ETAG_HEADER, url=URL + path)
        for ts, record_id, status, path in visits
    ]

    def get_latest_response_id(before, path):
        prior_responses = [
            visit for visit in visits if visit[0] < before and visit[2:] == (200, path)
        ]
        return max(prior_responses)[1] if prior_responses else None

    assert {
        record_id: row["response_id"]
        for record_id, row in collect_resolved_records(spark, records).items()
    } == {
        record_id: get_latest_response_id(ts, path)
        for ts, record_id, status, path in visits
        if status == 304
    }


def test_http_validators_determine_outcome_and_only_allowed_headers_are_merged(spark):
    stored_headers = (
        ETAG_HEADER,
        "Last-Modified: Monday",
        "Content-Length: 4",
        "Vary: a",
        "Vary: b",
    )
    result = collect_resolved_records(
        spark,
        [
            make_warc_record(
                "full",
                0,
                200,
                *stored_headers,
                body=b"page",
                extra=["WARC-Payload-Digest: sha1:A"],
            ),
            make_warc_record(
                "cut", 1, 200, 'ETag: "2"', extra=["WARC-Truncated: length"]
            ),
            make_warc_record(
                "tag",
                2,
                304,
                ETAG_HEADER,
                "vary: c",
                "Content-Length: 0",
                "Connection: close",
            ),
            make_warc_record(
                "weak", 2, 304, 'etag: W/"1"', url="HTTP://A.example:80#x"
            ),
            make_warc_record("date", 2, 304, "Last-Modified: Monday"),
            make_warc_record("new tag", 2, 304, 'ETag: "2"', "Last-Modified: Monday"),
            make_warc_record(
                "new digest", 2, 304, ETAG_HEADER, extra=["WARC-Payload-Digest: sha1:B"]
            ),
            make_warc_record("bare", 2, 304),
            make_warc_record("early", 0, 304, ETAG_HEADER),
            make_warc_record(
                "other profile",
                2,
                304,
                ETAG_HEADER,
                extra=["WARC-Profile: identical-payload-digest"],
            ),
        ],
    )
    assert {
        record_id: (row["outcome"], row["payload"]) for record_id, row in result.items()
    } == {
        **dict.fromkeys(["tag", "weak", "date"], ("resolved", b"page")),
        **dict.fromkeys(["new tag", "new digest"], ("changed", None)),
        "bare": ("unverified", None),
        "early": ("no_response", None),
    }
    merged_headers = [
        f"{header['name']}: {header['value']}" for header in result["tag"]["headers"]
    ]
    assert merged_headers == [
        "Last-Modified: Monday",
        "Content-Length: 4",
        ETAG_HEADER,
        "vary: c",
    ]


def test_handles_malformed_records_duplicates_and_column_name_collisions(spark):
    records = [
        None,
        b"",
        b"\xff junk",
        b"WARC/1.1\r\nContent-Length: 99999999999\r\n\r\n",
    ]
    records += [
        make_warc_record("full", 0, 200, ETAG_HEADER),
        make_warc_record("again", 1, 304, ETAG_HEADER),
    ] * 2
    records += [
        make_warc_record("nowhere", 0, 200, ETAG_HEADER, url=""),
        make_warc_record("no url", 1, 304, ETAG_HEADER, url=""),
    ]
    records += [
        make_warc_record(
            "no time", 1, 304, ETAG_HEADER, extra=["WARC-Date: 2024-02-30T00:00:00Z"]
        )
    ]
    result_df = resolve_revisits(
        with_extra_columns(
            make_captures_df(spark, records), "key", "outcome", "response"
        )
    )
    assert sorted(
        (row["record_id"], row["outcome"]) for row in collect_dicts(result_df)
    ) == [
        *[("again", "resolved")] * 2,
        ("no time", "no_response"),
        ("no url", "no_response"),
    ]


def test_payloads_are_read_and_shuffled_once(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    records = [
        make_warc_record("a", 0, 200, ETAG_HEADER),
        make_warc_record("b", 1, 304, ETAG_HEADER),
    ] * 2
    records += [
        make_warc_record("c", 2, 200, ETAG_HEADER),
        make_warc_record("d", 3, 304, ETAG_HEADER),
    ]
    make_captures_df(spark, records).write.parquet(str(tmp_path / "captures"))
    result_df = resolve_revisits(spark.read.parquet(str(tmp_path / "captures")))
    plan = get_executed_plan(result_df)
    assert len(re.findall(r"FileScan parquet \[[^\]]*payload#", plan)) == 1
    assert re.search(r"ReusedExchange \[[^\]]*payload#", plan)


def test_empty_table(spark):
    assert collect_resolved_records(spark, []) == {}
