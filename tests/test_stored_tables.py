"""Tests for table maintenance jobs, including reruns and failures, using synthetic logs."""

import hmac
import os
import uuid
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from logtally.jobs import export, quarantine
from logtally.jobs.incremental import IncrementalLoader
from logtally.jobs.loading import (
    ReconciliationError,
    PartitionsExistError,
    load_requests,
    reload_date,
    request_table,
)
from logtally.jobs.repair import repair_lines
from logtally.jobs.retention import RetentionPolicy
from logtally.jobs.url_hits import DailyUrlHits
from logtally.jobs.url_versions import UrlVersions
from tests.support import (
    to_multiset,
    day,
    simulate_crash_after,
    make_log_line,
    make_lines_df,
    make_request_row,
    make_requests_df,
    format_log_time,
    write_log,
)

INVALID_DATE_LINE = make_log_line(time="30/Feb/2024:00:00:00 -0500")


def list_parquet_files(directory):
    return set(directory.rglob("*.parquet"))


def test_reload_date_preserves_other_partitions(spark, tmp_path):
    log_dir = tmp_path / "logs"
    table = request_table(tmp_path / "table")
    write_log(
        log_dir / "a.gz",
        [make_log_line(), make_log_line(seconds=86400), INVALID_DATE_LINE, "junk"],
    )
    assert load_requests(spark, log_dir, table).rows == 3
    other_files = list_parquet_files(tmp_path / "table") - list_parquet_files(
        tmp_path / "table" / f"date={day(1)}"
    )

    write_log(log_dir / "b.gz", [make_log_line(), make_log_line(seconds=86401)])
    assert reload_date(spark, log_dir, table, day(1)).rows == 2
    counts_by_date = dict(table.read(spark).groupBy("date").count().collect())
    assert counts_by_date == {None: 1, day(0): 1, day(1): 2}
    assert len(other_files) == 2 and other_files < list_parquet_files(
        tmp_path / "table"
    )


def test_late_data_does_not_overwrite_existing_partition(spark, tmp_path):
    def count_rows_by_date():
        return dict(table.read(spark).groupBy("date").count().collect())

    table = request_table(tmp_path / "table")
    late_log_dir = tmp_path / "later"
    write_log(
        tmp_path / "first" / "a.gz", [make_log_line()] * 1000 + [INVALID_DATE_LINE]
    )
    write_log(
        late_log_dir / "b.gz",
        [
            make_log_line(),
            make_log_line(seconds=7 * 86400),
            INVALID_DATE_LINE,
            INVALID_DATE_LINE,
        ],
    )
    load_requests(spark, tmp_path / "first", table)
    with pytest.raises(PartitionsExistError) as exc_info:
        load_requests(spark, late_log_dir, table)
    assert exc_info.value.days == [day(0), None]
    assert count_rows_by_date() == {None: 1, day(0): 1000}

    load_requests(spark, late_log_dir, table, replace=[None], keep=[day(0)])
    assert count_rows_by_date() == {None: 2, day(0): 1000, day(7): 1}


def test_reload_date_with_missing_logs_raises_and_preserves_partition(spark, tmp_path):
    table = request_table(tmp_path / "table")
    write_log(tmp_path / "then" / "a.gz", [make_log_line()])
    write_log(tmp_path / "now" / "b.gz", [make_log_line(seconds=86400)])
    load_requests(spark, tmp_path / "then", table)
    with pytest.raises(ReconciliationError):
        reload_date(spark, tmp_path / "now", table, day(0))
    assert table.read(spark).count() == 1


def test_every_line_is_accepted_or_quarantined(spark, tmp_path):
    lines_df = make_lines_df(
        spark,
        [
            make_log_line(),
            make_log_line("localhost"),
            INVALID_DATE_LINE,
            make_log_line(status=2),
        ],
    )
    requests_df, rejected_df = quarantine.quarantine_lines(lines_df, tmp_path)
    assert {row.line_id for row in requests_df.collect()} == {0, 2}
    assert to_multiset(rejected_df) == to_multiset(
        [
            (1, make_log_line("localhost"), "host"),
            (3, make_log_line(status=2), "status"),
        ]
    )


def test_quarantine_fails_reconciliation_on_dropped_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quarantine, "clean_lines", lambda lines_df: lines_df.limit(0))
    with pytest.raises(ReconciliationError):
        quarantine.quarantine_lines(make_lines_df(spark, [make_log_line()]), tmp_path)


def test_repair_combines_fixes_and_keeps_unrepairable_lines_quarantined(
    spark, tmp_path
):
    positive_offset_time = format_log_time(0, "+0100")
    no_protocol_line = make_log_line(size="-").replace(" HTTP/1.1", "")
    repairable_lines = [
        make_log_line("1:2:3:4:5:6:7:aB"),
        make_log_line(time="30/Feb/2024:00:00:00 +0000"),
    ]
    repairable_lines.append(
        no_protocol_line.replace("a.example", "::").replace(
            format_log_time(0), positive_offset_time
        )
    )
    invalid_hosts = [
        "1:2:3:4:5:6:7",
        "1::2::3",
        "1:2:3:4::5:6:7:8",
        "12345::",
        ":::",
        "localhost",
    ]
    unrepairable_lines = [
        *map(make_log_line, invalid_hosts),
        no_protocol_line.replace("GET /", "GET HTTP/1.1"),
        make_log_line(time=positive_offset_time, status=2),
    ]
    rejected_df = quarantine.quarantine_lines(
        make_lines_df(spark, repairable_lines + unrepairable_lines), tmp_path
    ).rejected
    recovered_df, remaining_df = repair_lines(rejected_df, tmp_path / "repair")
    assert to_multiset(recovered_df) == to_multiset(
        [
            (0, "1:2:3:4:5:6:7:aB", "GET", "/", "HTTP/1.1", 200, 10, day(0), "host"),
            (1, "a.example", "GET", "/", "HTTP/1.1", 200, 10, None, "time"),
            (2, "::", "GET", "/", "(none)", 200, 0, day(0), "host,time,protocol"),
        ]
    )
    assert to_multiset(remaining_df) == to_multiset(rejected_df.filter("line_id > 2"))


def test_export_uses_daily_hmac_pseudonyms_and_masks_rare_paths(spark, tmp_path):
    rows = [make_request_row(f"h{n}", endpoint=f"/a{'?#'[n % 2]}{n}") for n in range(5)]
    rows += [
        make_request_row(f"h{n % 4}", days, "/b")
        for n in range(5)
        for days in (None, 1)
    ]
    # Dummy secrets, used only in this test.
    for secret in ("short", "long" * 20):
        exported_df = export.export_requests(
            make_requests_df(spark, rows), str(tmp_path / secret), secret
        )
        expected = []
        for host, method, endpoint, *other_fields, date in rows:
            pseudonym = hmac.digest(
                secret.encode(), f"{date or ''} {host}".encode(), "sha256"
            ).hex()
            path = "(rare)" if endpoint == "/b" else "/a"
            expected.append((date, pseudonym, method, path, *other_fields))
        assert to_multiset(exported_df) == to_multiset(expected)


def test_export_fails_reconciliation_on_pseudonym_collision(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(export, "_hmac", lambda key, message: F.lit("same"))
    requests_df = make_requests_df(
        spark, [make_request_row("a"), make_request_row("b")]
    )
    with pytest.raises(ReconciliationError):
        export.export_requests(requests_df, str(tmp_path / "export"), "made up")


def test_url_versions_are_extended_closed_and_inserted_idempotently(spark, tmp_path):
    def make_endpoint_rows(endpoint, *days_and_sizes):
        return [
            make_request_row(days=days, endpoint=endpoint, size=size)
            for days, size in days_and_sizes
        ]

    history = UrlVersions(spark, tmp_path)
    initial_rows = make_endpoint_rows(
        "/a", (0, 5), (0, 5), (0, 9), (1, 5), (1, 7)
    ) + make_endpoint_rows("/b", (0, 1))
    history.update(make_requests_df(spark, initial_rows), "first")
    closed_version_files = list_parquet_files(tmp_path / "table" / "state=closed-first")

    update_rows = make_endpoint_rows(
        "/a", (4, 7), (5, 0), (6, 5), (None, 3)
    ) + make_endpoint_rows("/c", (2, 8))
    updates_df = make_requests_df(spark, update_rows)
    assert history.update(updates_df, "week") and not history.update(updates_df, "week")
    with pytest.raises(ValueError, match="already covers"):
        history.update(updates_df, "renamed")
    assert to_multiset(history.read()) == to_multiset(
        [
            ("/a", 1, 5, day(0), day(1), 3),
            ("/a", 2, 7, day(1), day(6), 3),
            ("/a", 3, 5, day(6), None, 1),
            ("/b", 1, 1, day(0), None, 1),
            ("/c", 1, 8, day(2), None, 1),
        ]
    )
    assert closed_version_files and closed_version_files < list_parquet_files(tmp_path)


def test_backlog_loads_in_batches_without_rereading_files(spark, tmp_path):
    for file_index in range(5):
        write_log(
            tmp_path / "logs" / f"{file_index}.gz",
            [make_log_line()] * file_index + ["junk"],
        )
    loader = IncrementalLoader(
        spark, tmp_path / "logs", tmp_path / "store", files_per_batch=2
    )
    batch = loader.store_requests()
    (tmp_path / "logs" / "1.gz").write_bytes(b"would fail if it were read again")
    loader.record_files(batch, day(0))
    assert loader.run(day(0)) == 3
    expected = [(f"{n}.gz", day(0), n + 1, n, 10 * n) for n in range(5)]
    assert to_multiset(loader.loaded_files()) == to_multiset(expected)


def test_incremental_load_recovers_from_interruption(spark, tmp_path):
    log_dir = tmp_path / "logs"
    store_dir = tmp_path / "store"
    write_log(log_dir / "a.gz", [make_log_line(), make_log_line(), "junk"])
    write_log(log_dir / "empty.gz", [])
    assert IncrementalLoader(spark, log_dir, store_dir).run(day(0)) == 2

    (log_dir / "a.gz").write_bytes(b"would fail if it were read again")
    write_log(log_dir / "b.gz", [make_log_line()])
    interrupted_loader = IncrementalLoader(spark, log_dir, store_dir)
    interrupted_loader.store_requests()
    assert interrupted_loader.requests().count() == 2

    write_log(log_dir / "c.gz", [make_log_line(size=5)])
    loader = IncrementalLoader(spark, log_dir, store_dir)
    assert loader.run(day(7)) == 2
    assert spark.read.parquet(str(store_dir / "requests")).count() == 4
    assert to_multiset(loader.loaded_files()) == to_multiset(
        [
            ("a.gz", day(0), 3, 2, 20),
            ("empty.gz", day(0), 0, 0, 0),
            ("b.gz", day(7), 1, 1, 10),
            ("c.gz", day(7), 1, 1, 5),
        ]
    )

    files_before = list_parquet_files(store_dir)
    assert loader.run(day(14)) == 0
    assert list_parquet_files(store_dir) == files_before


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = DailyUrlHits(spark, tmp_path)
    initial_rows = [
        make_request_row(days=0),
        make_request_row(days=1),
        make_request_row(days=None),
    ]
    table.merge(make_requests_df(spark, initial_rows), "first")
    unaffected_files = list_parquet_files(tmp_path / "table" / f"date={day(0)}")

    late_df = make_requests_df(
        spark, [make_request_row(days=None), make_request_row(days=1, endpoint="/new")]
    )
    assert table.merge(late_df, "late")
    assert not table.merge(late_df, "late")
    assert to_multiset(table.outcomes("late")) == to_multiset(
        [
            (None, "/", 2, "updated"),
            (day(0), "/", 1, "unchanged"),
            (day(1), "/", 1, "unchanged"),
            (day(1), "/new", 1, "inserted"),
        ]
    )
    assert unaffected_files == list_parquet_files(tmp_path / "table" / f"date={day(0)}")
    assert not list_parquet_files(tmp_path / "staged")


def test_merge_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError):
        DailyUrlHits(spark, tmp_path).merge(make_requests_df(spark, []), "../elsewhere")


@pytest.fixture
def archive(spark):
    table_name = f"requests_{uuid.uuid4().hex}"
    rows = [
        make_request_row(f"h{n}.example", days)
        for days in (None, 0, 1, 2)
        for n in range(3)
    ]
    make_requests_df(spark, rows).write.partitionBy("date").saveAsTable(table_name)
    return table_name


def test_retention_replaces_expired_partitions_with_summaries(spark, archive, tmp_path):
    policy = RetentionPolicy(spark, archive, tmp_path, days=2)
    assert policy.enforce() == [day(0)]
    files_before = list_parquet_files(tmp_path)
    assert policy.enforce() == []
    assert list_parquet_files(tmp_path) == files_before
    assert spark.table(archive).filter(F.col("date") == day(0)).isEmpty()
    assert to_multiset(policy.inventory()) == to_multiset(
        [(day(0), "summary", 1, 3, 30)]
        + [(date, "detail", 3, 3, 30) for date in (None, day(1), day(2))]
    )


@pytest.mark.parametrize("crash", [(RetentionPolicy, "_drop_detail")])
def test_retention_retry_ignores_file_modification_times(
    spark, archive, tmp_path, crash
):
    policy = RetentionPolicy(spark, archive, tmp_path, days=2)
    with simulate_crash_after(*crash):
        policy.enforce()
    make_requests_df(spark, [make_request_row(days=0)]).write.insertInto(archive)
    for uri in spark.table(archive).inputFiles():
        os.utime(urlsplit(uri).path, (10**9, 10**9))
    spark.catalog.refreshTable(archive)
    assert policy.enforce() == [day(0)]
    (summary,) = policy.inventory().filter("tier = 'summary'").collect()
    assert (summary.hits, summary.bytes) == (4, 40)
