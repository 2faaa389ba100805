"""Test reports on small synthetic inputs against hand-calculated results."""

import datetime
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from logtally.functions.fields import extract_referrer_host
from logtally.plans import rankings
from logtally.reports import (
    audience,
    caching,
    funnels,
    leaders,
    load,
    log_health,
    navigation,
    networks,
    searches,
    traffic,
    trends,
)
from logtally.sources.tables import NETWORK_BLOCKS_SCHEMA
from tests.support import (
    to_multiset,
    day,
    make_fields_row,
    make_df,
    make_log_line,
    make_lines_df,
    make_request_row,
    make_requests_df,
    collect_tuples,
    format_log_time,
    make_timed_requests_df,
)


def assert_rows_equal(result, *expected_rows):
    assert to_multiset(result) == to_multiset(list(expected_rows))


def make_daily_requests(spark, column, values_by_day):
    """Build one request per value for each day, with ``column`` set to that value.

    A string supplies one value per character.
    """
    rows = [
        make_request_row(days=n, **{column: value})
        for n, values in values_by_day.items()
        for value in values
    ]
    return make_requests_df(spark, rows)


def test_referrer_hosts(spark):
    hosts_by_referrer = {
        "http://ann:pw@shop.example/x": "shop.example",
        "http://ann@shop.example/": "shop.example",
        "HTTPS://Shop.Example.:8443?next=a@b.example": "shop.example",
        "https://bücher.example": "bücher.example",
        "http://[2001:DB8::1]:80/": "[2001:db8::1]",
        "android-app://mail/": "",
        "-": "",
    }
    lines = make_lines_df(
        spark,
        [f'{make_log_line()} "{referrer}" "agent"' for referrer in hosts_by_referrer],
    )
    actual = lines.orderBy("line_id").select(extract_referrer_host(F.col("value")))
    assert [host for (host,) in collect_tuples(actual)] == list(
        hosts_by_referrer.values()
    )
    assert_rows_equal(
        leaders.get_top_referrers(lines, k=1), (day(0), "shop.example", 3, 1)
    )


def test_top_urls_by_period(spark):
    requests = make_daily_requests(
        spark, "endpoint", {-4: "aa", -1: "b", 0: "bb", None: "cccc"}
    )
    assert_rows_equal(
        leaders.get_top_urls_by_period(requests, k=1),
        ("week", day(-7), "a", 2, 1),
        ("week", day(0), "b", 2, 1),
        ("month", datetime.date(2024, 2, 1), "a", 2, 1),
        ("month", datetime.date(2024, 3, 1), "b", 3, 1),
        ("all", None, "c", 4, 1),
    )


def test_rolling_top_urls(spark):
    requests = make_daily_requests(
        spark, "endpoint", {0: "aaa", 6: "bb", 7: "a", None: "cccc"}
    )
    result = leaders.get_rolling_top_urls(requests, k=1)
    assert_rows_equal(
        result, (day(0), "a", 3, 1), (day(6), "a", 3, 1), (day(7), "b", 2, 1)
    )


def test_top_missing_urls(spark):
    rows = [make_request_row(host, endpoint="/gone", status=404) for host in "aab"]
    rows += [make_request_row(endpoint="/typo", status=404)] + [
        make_request_row(status=410)
    ] * 4
    assert_rows_equal(
        leaders.get_top_missing_urls(make_requests_df(spark, rows), k=1),
        (day(0), "/gone", 3, 2),
    )


def test_top_hosts_by_bytes(spark):
    rows = [
        make_request_row("a", size=3 * 2**31),
        *[make_request_row("b", size=2**30)] * 2,
        make_request_row("c", 1, size=0),
    ]
    result = leaders.get_top_hosts_by_bytes(make_requests_df(spark, rows), k=1)
    assert_rows_equal(
        result, (day(0), "a", 3 * 2**31, 1, 0.75), (day(1), "c", 0, 1, None)
    )


def test_top_paths(spark):
    url_variants = [
        "/A/",
        "//a?x=1",
        "/a/index.html",
        "/a#top",
        "/a#top",
        "/index.html",
        "/É",
    ]
    result = leaders.get_top_paths(
        make_daily_requests(spark, "endpoint", {0: url_variants})
    )
    assert_rows_equal(
        result, (day(0), "/a", 5, 4), (day(0), "/", 1, 1), (day(0), "/É", 1, 1)
    )


def test_top_domains(spark):
    hosts = ["a.shop.example", "A.Shop.Example.", "b.c.shop.example", "10.0.0.1", "::1"]
    result = leaders.get_top_domains(make_daily_requests(spark, "host", {0: hosts}))
    assert_rows_equal(
        result, (day(0), "shop.example", 3, 2), (day(0), "(unresolved)", 2, 2)
    )


def test_top_urls_of_top_hosts(spark):
    rows = [
        make_request_row(host, endpoint=url)
        for host, url in ["ax", "ax", "ay", "by", "by"]
    ]
    result = leaders.get_top_urls_of_top_hosts(
        make_requests_df(spark, rows), hosts=1, urls=1
    )
    assert_rows_equal(result, (day(0), "a", 3, "x", 2))


def test_top_networks(spark):
    blocks = [("10.0.0.0/8", "wide"), ("10.1.0.0/16", "z"), ("10.1.0.0/16", "narrow")]
    blocks += [("11.0.0.0/33", "malformed"), ("10.2.0.0/16", None)]
    hosts = [
        "10.1.2.3",
        "10.1.2.3",
        "10.2.0.0",
        "10.0.255.255",
        "11.0.0.1",
        "a.example",
    ]
    requests = make_daily_requests(spark, "host", {0: hosts})
    assert_rows_equal(
        networks.get_top_networks(
            requests, make_df(spark, blocks, NETWORK_BLOCKS_SCHEMA)
        ),
        (day(0), "narrow", 2, 1),
        (day(0), "wide", 2, 2),
        (day(0), "(unknown)", 1, 1),
    )


def test_rank_changes(spark):
    requests = make_daily_requests(
        spark, "endpoint", {0: "aabbc", 1: "bbcc", 3: "d", None: "e"}
    )
    assert_rows_equal(
        trends.find_rank_changes(requests, k=1),
        (day(1), "a", 0, None, 2, 1, "left"),
        (day(1), "b", 2, 1, 2, 1, "stayed"),
        (day(1), "c", 2, 1, 1, 2, "entered"),
    )


def test_top_host_streaks(spark):
    requests = make_daily_requests(
        spark, "host", {0: "aab", 1: "a", 2: "abb", 3: "a", 5: "a"}
    )
    assert_rows_equal(
        trends.find_top_host_streaks(requests, k=1),
        ("a", day(0), day(1), 2, 3),
        ("b", day(2), day(2), 1, 2),
        ("a", day(3), day(3), 1, 1),
        ("a", day(5), day(5), 1, 1),
    )


def test_traffic_spikes(spark):
    requests = make_daily_requests(
        spark, "endpoint", {0: "a" * 7 + "b" * 8, 7: "abc" * 5 + "dddd"}
    )
    assert_rows_equal(
        trends.find_traffic_spikes(requests),
        (day(7), "a", 5, 7, 5.0),
        (day(7), "c", 5, 0, None),
    )


def test_new_returning_and_retained_hosts(spark):
    requests = make_daily_requests(
        spark, "host", {0: "aab", 6: "bc", 14: "ad", None: "de"}
    )
    assert_rows_equal(
        audience.count_new_and_returning_hosts(requests),
        (day(0), 2, 2, 0, 2),
        (day(6), 2, 1, 1, 3),
        (day(14), 2, 1, 1, 4),
    )
    assert_rows_equal(
        audience.compute_weekly_retention(requests),
        (day(0), 0, 3, 3, 1.0),
        (day(0), 2, 1, 3, 1 / 3),
        (day(14), 0, 1, 1, 1.0),
    )


def test_daily_summary(spark):
    statuses = (200, 301, 304, 400, 499, 500, 600, 200)
    rows = [
        make_request_row(f"h{n % 3}", 0, f"/{n % 2}", status)
        for n, status in enumerate(statuses)
    ]
    result = traffic.compute_daily_summary(make_requests_df(spark, rows))
    assert_rows_equal(result, (day(0), 8, 3, 2, 80, 1, 1, 2, 1, 3 / 8))


def test_subtotals(spark):
    rows = [
        make_request_row("a"),
        make_request_row("a", None, status=404),
        make_request_row("b", None),
    ]
    result = traffic.compute_subtotals(make_requests_df(spark, rows))
    assert result.count() == 16
    assert_rows_equal(
        result.filter("grouped_by IN ('total', 'date', 'method,status')"),
        ("total", None, None, None, 3, 2, 30),
        ("date", None, None, None, 2, 2, 20),
        ("date", day(0), None, None, 1, 1, 10),
        ("method,status", None, "GET", 200, 2, 2, 20),
        ("method,status", None, "GET", 404, 1, 1, 10),
    )


def test_directory_totals(spark):
    visits = [("a", "/x/y/z.html"), ("b", "/x/?next=/q/"), ("b", "/x"), ("c", "*")]
    rows = [make_request_row(host, endpoint=url) for host, url in visits]
    result = traffic.compute_directory_totals(make_requests_df(spark, rows))
    assert_rows_equal(
        result, ("/", 0, 3, 2, 30), ("/x/", 1, 2, 2, 20), ("/x/y/", 2, 1, 1, 10)
    )


def test_hourly_traffic(spark):
    rows = [
        make_fields_row("a", 0),
        make_fields_row("a", 1, size=None),
        make_fields_row("b", 3599),
        make_fields_row("a", 86399),
    ]
    empty_hours = [(day(0), hour, 0, 0, 0) for hour in range(1, 23)]
    result = load.compute_hourly_traffic(make_timed_requests_df(spark, rows))
    assert_rows_equal(
        result, (day(0), 0, 3, 2, 20), *empty_hours, (day(0), 23, 1, 1, 10)
    )


def test_entries_exits_and_transitions(spark):
    host_a_views = [(0, "/"), (5, "/logo.png"), (1800, "/a/?x=1"), (3601, "/")]
    host_b_views = [(0, "/"), (1, "/"), (2, "/b/"), (3, "/"), (4, "/b/")]
    rows = [make_fields_row("a", *view) for view in host_a_views] + [
        make_fields_row("b", *view) for view in host_b_views
    ]
    assert_rows_equal(
        navigation.count_entries_and_exits(make_timed_requests_df(spark, rows)),
        ("/", 5, 3, 1, 1, 1 / 3),
        ("/a/", 1, 0, 1, 0, None),
        ("/b/", 2, 0, 1, 0, None),
    )
    assert_rows_equal(
        navigation.aggregate_transitions(make_timed_requests_df(spark, rows)),
        ("/", "/a/", 1, 1, 1 / 3),
        ("/", "/b/", 2, 1, 2 / 3),
        ("/b/", "/", 1, 1, 1.0),
    )


def test_file_quality(spark):
    mixed_lines = [
        make_log_line(),
        make_log_line(seconds=86400),
        make_log_line(time="30/Feb/2024:00:00:00 -0500"),
        make_log_line("x"),
        "",
    ]
    rows = [("a.gz", value) for value in mixed_lines] + [
        ("b.gz", make_log_line(time=format_log_time(0, "+0100")))
    ]
    assert_rows_equal(
        log_health.summarize_file_quality(
            make_df(spark, rows, "file_name string, value string")
        ),
        ("a.gz", 5, 3, 2, 1, 1, 1, 1, day(0), day(1), 0.4),
        ("b.gz", 1, 0, 0, 1, 0, 0, 0, None, None, 1.0),
    )


def test_misparsed_fields(spark):
    values = [
        make_log_line(),
        make_log_line(size="-"),
        make_log_line().replace("- -", "- 404"),
        f'{make_log_line()} "-" "agent"',
    ]
    result = log_health.find_misparsed_fields(make_lines_df(spark, values))
    assert_rows_equal(result, (2, 404, 200, 10, 10), (3, 200, 200, 0, 10))


def test_ordered_host_hits_sorts_by_date_hits_desc_and_host(spark, odd_data):
    rows = collect_tuples(rankings.ordered_host_hits(spark, odd_data))
    assert rows[0][0] is None
    assert rows == sorted(
        rows, key=lambda row: (row[0] is not None, row[0], -row[2], row[1])
    )


def test_funnel_requires_strictly_ordered_steps_within_one_session(spark):
    visits = {
        "through": [
            (86398, "b"),
            (86399, "a"),
            (86400, "b"),
            (88000, "x"),
            (89800, "c"),
        ],
        "same second": [(0, "a"), (0, "b"), (1, "c")],
        "two sessions": [(0, "a"), (1, "b"), (1802, "c")],
        "never": [(86400, "x")],
    }
    rows = [
        make_fields_row(host, *visit)
        for host, host_visits in visits.items()
        for visit in host_visits
    ]
    steps = [F.col("endpoint") == name for name in "abc"]
    assert_rows_equal(
        funnels.compute_session_funnel(make_timed_requests_df(spark, rows), steps),
        *[(day(0), 1, 3, 0.75), (day(0), 2, 2, 2 / 3), (day(0), 3, 1, 0.5)],
        *[(day(1), 1, 0, 0.0), (day(1), 2, 0, None), (day(1), 3, 0, None)],
    )


def test_search_phrases(spark):
    queries = ["q=100%", "q=%FF%41", "aq=x&q=%C3%89%2B%2541#q=y&q=z", "q=+", "x=1"]
    rows = [make_fields_row("a", 0, f"/search?{query}") for query in queries]
    rows += [
        make_fields_row("b", second, "/search?q=Red+%20Fox")
        for second in (549, 550, 609, 609, 610)
    ]
    rows += [
        make_fields_row("b", 610),
        make_fields_row("c", 600, "/search?q=red+fox"),
        make_fields_row("c", 0, "/Search?q=x"),
    ]
    assert_rows_equal(
        searches.summarize_search_phrases(make_timed_requests_df(spark, rows)),
        *[(phrase, 1, 1, 0) for phrase in ("100%", "%ff%41", "É+%41")],
        ("red fox", 6, 2, 3),
    )


def test_cache_savings_match_sequential_replay(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng, ttls = random.Random(0), (1, 60, 3600)
    cacheable_requests = [
        (rng.choice("aaaabc"), rng.randrange(-500, 500) * 10, -rng.randrange(9))
        for _ in range(900)
    ]
    expected = defaultdict(int)
    expiry = defaultdict(lambda: -np.inf)
    for ttl in ttls:
        for url, second, negated_size in sorted(cacheable_requests):
            is_cache_hit = second < expiry[ttl, url]
            expiry[ttl, url] = expiry[ttl, url] if is_cache_hit else second + ttl
            expected[ttl, day(second // 86400)] += np.outer(
                [1, is_cache_hit], [1, -negated_size]
            )
    rows = [
        make_fields_row("h", second, url, size=-negated_size)
        for url, second, negated_size in cacheable_requests
    ]
    rows += [make_fields_row(status=304), make_fields_row(method="POST")]
    result = caching.compute_cache_savings(make_timed_requests_df(spark, rows), ttls)
    assert_rows_equal(
        result, *[(*key, *totals.ravel().tolist()) for key, totals in expected.items()]
    )
