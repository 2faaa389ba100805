"""End-to-end tests for the daily report, from gzip files to console and CSV output. Log lines are synthetic."""

import csv
import gzip
import io
from itertools import product

import pytest
from pyspark.sql import functions as F

from logtally import cached_requests, read_logs, run_report
from logtally.__main__ import main
from logtally.jobs import daily_report, delivery
from logtally.jobs.daily_report import build_all_reports
from logtally.jobs.delivery import deliver_logs
from logtally.sinks.reports import read_csv_report, write_csv_report
from logtally.sources import logs
from logtally.sources.scratch import cached
from tests.support import (
    to_multiset,
    day,
    make_df,
    make_log_line,
    with_read_counter,
    make_request_row,
    make_requests_df,
    collect_tuples,
    write_log,
)

UNDATED_LINE = make_log_line("u.example", time="30/Feb/2024:00:00:00 -0500")


@pytest.fixture
def folder(tmp_path):
    log_dir = tmp_path / "logs [a] 100%"
    write_log(
        log_dir / "a.gz",
        [make_log_line("a.example")] * 2
        + [make_log_line("b.example"), UNDATED_LINE, ""],
    )
    write_log(
        log_dir / "b c+d.gz", [make_log_line("a.example"), make_log_line("localhost")]
    )
    return log_dir


def test_reads_only_top_level_log_files(spark, folder):
    for name in "x.log x.GZ x.gz.tmp _x.gz .x.gz old/x.gz k=v/x.gz d.gz/x.gz".split():
        write_log(folder / name, ["passed over"])
    counts_df = read_logs(spark, folder).groupBy("file_name").count()
    assert dict(counts_df.collect()) == {"a.gz": 5, "b c+d.gz": 2}


@pytest.mark.parametrize("spelling", ["{}/", "file:{}", "file://{}", "{}/../é"])
def test_accepts_equivalent_directory_paths(spark, tmp_path, spelling):
    write_log(tmp_path / "é" / "a.gz", ["kept"])
    write_log(tmp_path / "é" / "b" / "a.gz", ["passed over"])
    assert collect_tuples(read_logs(spark, spelling.format(tmp_path / "é"))) == [
        ("a.gz", "kept")
    ]


def test_accepts_filesystem_uri_with_authority(spark, tmp_path):
    write_log(tmp_path / "a.gz", ["kept"])
    write_log(tmp_path / "logs" / "a.gz", ["passed over"])
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.site.link./logs", tmp_path.as_uri())
    assert collect_tuples(read_logs(spark, "viewfs://site/logs")) == [("a.gz", "kept")]


def test_strips_only_line_endings(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(gzip.compress(" é\t\r\n\nlast".encode()))
    assert [row.value for row in read_logs(spark, tmp_path).collect()] == [
        " é\t",
        "",
        "last",
    ]


def test_directory_without_logs_raises(spark, tmp_path):
    write_log(tmp_path / "old" / "a.gz", [make_log_line()])
    write_log(tmp_path / "a.log", [make_log_line()])
    for path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(logs.NoLogsError):
            read_logs(spark, path)


def test_reads_local_file_with_colon_in_name(spark, tmp_path):
    write_log(tmp_path / "b-10:00.gz", ["kept"])
    listed_df = logs.read_listed_logs(spark, tmp_path, ["b-10:00.gz"])
    assert (
        collect_tuples(read_logs(spark, tmp_path))
        == collect_tuples(listed_df)
        == [("b-10:00.gz", "kept")]
    )


def test_prints_cleaning_summary_to_stderr(spark, folder, capsys):
    run_report(spark, folder, "hosts", 1, "csv")
    expected = "7 rows before cleaning, 5 after, 2 dropped; missing values: host 2, time 1, method 1"
    assert expected in capsys.readouterr().err


def test_delivers_only_complete_downloads(spark, tmp_path, monkeypatch):
    def fake_urlopen(url, timeout):
        response = io.BytesIO(gzip.compress(url.encode()))
        response.length = 7 if "cut" in url else 0
        return response

    monkeypatch.setattr(delivery, "urlopen", fake_urlopen)
    urls = {
        "a b.gz": "https://logs.example/a%20b.gz?x=1",
        "c.gz": "ftp://logs.example/c.gz",
    }
    assert deliver_logs(spark, urls.values(), tmp_path) == list(urls)
    with pytest.raises(Exception, match="cut off"):
        deliver_logs(spark, ["http://logs.example/cut.gz"], tmp_path)
    assert dict(collect_tuples(read_logs(spark, tmp_path))) == urls


def test_repartitions_oversized_file(spark, tmp_path):
    large_file_lines = [make_log_line(seconds=second) for second in range(5000)]
    write_log(tmp_path / "big.gz", large_file_lines)
    write_log(tmp_path / "small.gz", ["x"])
    lines_df = read_logs(spark, tmp_path, spread=6)
    assert to_multiset(lines_df) == to_multiset(
        [("big.gz", line) for line in large_file_lines] + [("small.gz", "x")]
    )
    partition_ids_df = lines_df.withColumn("task", F.spark_partition_id()).filter(
        "file_name = 'big.gz'"
    )
    assert partition_ids_df.select("task").distinct().count() == 6


def test_console_report_prints_every_row_in_order(spark, folder, capsys):
    long_host = "x" * 300 + ".example"
    tied_hosts = [f"h{i:02d}.example" for i in range(30)] + [long_host]
    write_log(folder / "c.gz", [make_log_line(host, 86400) for host in tied_hosts])
    result = run_report(spark, folder, "hosts", 1)

    assert capsys.readouterr().out.splitlines() == [
        "date\thost\thits",
        "NULL\tu.example\t1",
        f"{day(0)}\ta.example\t3",
        *[f"{day(1)}\t{host}\t1" for host in tied_hosts],
    ]
    assert result.report.count() == 33
    assert (
        result.cleaning.rows_in,
        result.cleaning.rows_kept,
        result.cleaning.rows_dropped,
    ) == (38, 36, 2)
    assert list(result.cleaning.missing.values()) == [2, 1, 1, 1, 1, 1, 0]


def test_csv_report_is_single_sorted_file_and_preserves_special_characters(
    spark, tmp_path
):
    endpoints = [
        "/a,b",
        '/"q"',
        '/\\"',
        "/back\\",
        "\\\\",
        '""',
        "#x",
        "/é\u00a0",
        "\x01/",
        "null",
    ]
    write_log(
        tmp_path / "a.gz",
        [UNDATED_LINE] + [make_log_line(endpoint=endpoint) for endpoint in endpoints],
    )
    result = run_report(spark, tmp_path, "urls", 3, "csv")

    expected = [(None, "/", 1)] + [
        (day(0), endpoint, 1) for endpoint in sorted(endpoints)
    ]
    assert collect_tuples(result.report) == expected
    (part_file,) = (tmp_path / "top3urlsperday.csv").glob("*.csv")
    assert list(csv.reader(part_file.read_text("utf-8").splitlines())) == [
        ["date", "endpoint", "hits"],
        *[[str(date or ""), endpoint, "1"] for date, endpoint, _ in expected],
    ]


def test_short_strings_round_trip_through_csv(spark, tmp_path):
    alphabet = '\\",a#\0\ufeff\u2028'
    texts = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product(alphabet, repeat=length)
    ]
    report_df = make_df(
        spark, [(None, text) for text in texts], "date date, endpoint string"
    )
    write_csv_report(report_df, str(tmp_path / "report"), [F.col("endpoint")])
    assert to_multiset(
        read_csv_report(spark, str(tmp_path / "report"), report_df.schema)
    ) == to_multiset(report_df)


def test_rerun_overwrites_report(spark, folder):
    run_report(spark, folder, "hosts", 1, "csv")
    write_log(folder / "new.gz", [make_log_line("b.example")] * 3)
    report_df = run_report(spark, folder, "hosts", 1, "csv", single_file=False).report
    assert to_multiset(report_df) == to_multiset(
        [(None, "u.example", 1), (day(0), "b.example", 4)]
    )


def test_counts_are_read_once_for_rank_thresholds_and_once_for_top_rows(
    spark, folder, monkeypatch
):
    read_counter = spark.sparkContext.accumulator(0)
    original_top_rows = daily_report.top_rows

    def instrumented_top_rows(counts_df, *args, **kwargs):
        return original_top_rows(
            with_read_counter(counts_df, read_counter), *args, **kwargs
        )

    monkeypatch.setattr(daily_report, "top_rows", instrumented_top_rows)
    report_df = run_report(spark, folder, "urls", 3, "csv").report
    assert collect_tuples(report_df) == [(None, "/", 1), (day(0), "/", 4)]
    assert read_counter.value == 2 * 2


def test_logs_without_valid_requests_produce_empty_report(spark, tmp_path):
    write_log(tmp_path / "a.gz", ["", "junk", make_log_line("localhost")])
    result = run_report(spark, tmp_path, "urls", 3, "csv")
    assert result.report.collect() == [] and result.cleaning.rows_dropped == 3
    (part_file,) = (tmp_path / "top3urlsperday.csv").glob("*.csv")
    assert part_file.read_text() == "date,endpoint,hits\n"


def test_does_not_overwrite_non_report_paths(spark, folder):
    for path in (folder, folder / "a.gz"):
        with pytest.raises(FileExistsError):
            write_csv_report(spark.range(1), str(path), [F.col("id")])
    assert read_logs(spark, folder).count() == 7


@pytest.mark.parametrize(
    "arguments", [("hosts", 0), ("visitors", 3), ("hosts", 3, "pdf")]
)
def test_validates_arguments_before_reading(spark, tmp_path, arguments):
    with pytest.raises(ValueError):
        run_report(spark, tmp_path / "absent", *arguments)


def test_cached_requests_do_not_reread_source_files(spark, folder):
    with cached_requests(spark, folder) as requests_df:
        for path in folder.glob("*.gz"):
            path.write_bytes(b"no longer a log")
        assert to_multiset(
            build_all_reports(requests_df, 1).filter("date IS NOT NULL")
        ) == to_multiset([("hosts", day(0), "a.example", 3), ("urls", day(0), "/", 4)])
    assert not requests_df.is_cached


def test_cached_requests_are_scanned_once_per_report(spark):
    read_counter = spark.sparkContext.accumulator(0)
    with cached(
        make_requests_df(spark, [make_request_row(f"h{n}.example") for n in range(10)])
    ) as requests_df:
        assert (
            len(
                build_all_reports(
                    with_read_counter(requests_df, read_counter), 3
                ).collect()
            )
            == 11
        )
    assert read_counter.value == 2 * 10


def test_all_reports_keep_null_keys_duplicates_and_ties(spark):
    rows = (
        [make_request_row(None, None, None)] * 2
        + [make_request_row("", None, "")] * 2
        + [make_request_row("x", None, "x")]
    )
    rows += [make_request_row("same", 0, "same")]
    assert to_multiset(
        build_all_reports(make_requests_df(spark, rows), 1)
    ) == to_multiset(
        [
            (report_type, *top_row)
            for report_type in ("hosts", "urls")
            for top_row in [(None, None, 2), (None, "", 2), (day(0), "same", 1)]
        ]
    )
    assert build_all_reports(make_requests_df(spark, []), 1).collect() == []


def test_delivery_skips_existing_file_names(spark, folder, tmp_path):
    sources = [tmp_path / "outbox" / name for name in ("a.gz", "né w%.gz")]
    for source in sources:
        write_log(source, [make_log_line("new.example")])
    original_bytes = (folder / "a.gz").read_bytes()

    assert deliver_logs(spark, sources, folder) == ["né w%.gz"]
    assert deliver_logs(spark, sources, folder) == []
    assert (folder / "a.gz").read_bytes() == original_bytes
    assert (folder / "né w%.gz").read_bytes() == sources[1].read_bytes()


def test_failed_delivery_leaves_no_log_file(spark, tmp_path):
    with pytest.raises(Exception, match="absent.gz"):
        deliver_logs(spark, [tmp_path / "absent.gz"], tmp_path / "logs")
    assert not list((tmp_path / "logs").glob("*.gz"))


@pytest.mark.usefixtures("spark")
def test_command_line(folder, tmp_path, capsys):
    landing_dir = str(tmp_path / "inbox")
    assert main(["hosts", "--top", "1", "--logs", landing_dir]) == 1
    assert (
        main(
            [
                "hosts",
                "--top",
                "1",
                "--logs",
                landing_dir,
                "--fetch",
                str(folder / "a.gz"),
            ]
        )
        == 0
    )
    assert f"{day(0)}\ta.example\t2" in capsys.readouterr().out
    assert (
        main(
            [
                "urls",
                "--top",
                "2",
                "--logs",
                landing_dir,
                "--csv",
                "--reports",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert (tmp_path / "top2urlsperday.csv").is_dir()
    with pytest.raises(SystemExit):
        main(["hosts", "--top", "0", "--logs", landing_dir])
