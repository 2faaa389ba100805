"""Tests for time-based reports with non-default thresholds against a pure-Python reference."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise

import pytest

from logtally.reports.incidents import find_coverage_gaps, find_error_episodes
from logtally.reports.load import compute_daily_peaks, find_rate_limit_breaches
from logtally.reports.navigation import find_broken_link_sources
from logtally.reports.sessions import sessionize_requests
from tests.support import (
    timestamp_at,
    to_multiset,
    day,
    make_fields_row,
    collect_tuples,
    make_timed_requests_df,
)


@pytest.fixture(scope="module")
def events():
    """Generate synthetic (host, second, endpoint, status) request events spanning midnight."""
    rng = random.Random(0)
    return [
        (host, second, f"/{rng.randrange(4)}.html", rng.choice([200, 200, 404, 500]))
        for host in ("a.example", "b.example")
        for second in accumulate(
            rng.choices([0, 1, 3, 6, 7, 8, 700, 701], k=400), initial=-30_000
        )
    ]


@pytest.fixture(scope="module")
def requests(spark, events):
    return make_timed_requests_df(spark, [make_fields_row(*event) for event in events])


@pytest.mark.parametrize("gap", [7, 700])
def test_sessions_match_reference(requests, events, gap):
    sessions = defaultdict(list)
    for host, second, endpoint, _ in events:
        if not sessions[host] or second - sessions[host][-1][-1][0] > gap:
            sessions[host].append([])
        sessions[host][-1].append((second, endpoint))
    expected = []
    for host, host_sessions in sessions.items():
        for session_number, session in enumerate(host_sessions, start=1):
            seconds, endpoints = zip(*session, strict=True)
            totals = len(session), len(set(endpoints)), 10 * len(session)
            expected.append(
                (
                    host,
                    timestamp_at(seconds[0]),
                    timestamp_at(seconds[-1]),
                    session_number,
                    *totals,
                )
            )
    assert to_multiset(sessionize_requests(requests, gap)) == to_multiset(expected)


@pytest.mark.parametrize(("limit", "seconds"), [(1, 1), (2, 7), (30, 5000)])
def test_rate_limit_breaches_match_reference(requests, events, limit, seconds):
    breaches = defaultdict(list)
    for host, second, *_ in events:
        request_count = sum(
            other_host == host and 0 <= second - other_second < seconds
            for other_host, other_second, *_ in events
        )
        if request_count > limit:
            breaches[timestamp_at(second).date(), host].append(
                (request_count, timestamp_at(second))
            )
    expected = [
        (*key, len(group), max(group)[0], group[0][1])
        for key, group in breaches.items()
    ]
    assert expected and to_multiset(
        find_rate_limit_breaches(requests, limit, seconds)
    ) == to_multiset(expected)


def test_broken_link_sources_match_reference(requests, events):
    hits, hosts = Counter(), defaultdict(set)
    for host, second, endpoint, status in events:
        if status == 404:
            prior_views = [
                (second - other_second, page)
                for other_host, other_second, page, other_status in events
                if other_host == host
                and other_status == 200
                and 1 <= second - other_second <= 7
            ]
            key = endpoint, min(prior_views)[1] if prior_views else None
            hits[key] += 1
            hosts[key].add(host)
    expected = [(*key, count, len(hosts[key])) for key, count in hits.items()]
    assert to_multiset(find_broken_link_sources(requests, seconds=7)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("seconds", [7, 401])
def test_coverage_gaps_match_reference(requests, events, seconds):
    event_times = sorted({second for _, second, *_ in events})
    expected = [
        (timestamp_at(start), timestamp_at(end), end - start)
        for start, end in pairwise(event_times)
        if end - start > seconds
    ]
    assert expected and to_multiset(
        find_coverage_gaps(requests, seconds)
    ) == to_multiset(expected)


def test_error_episodes_match_reference(requests, events):
    minute_buckets = defaultdict(list)
    for host, second, _, status in events:
        minute_buckets[second // 60].append(host if status == 500 else None)
    high_error_minutes = sorted(
        minute
        for minute, hosts in minute_buckets.items()
        if 2 * hosts.count(None) <= len(hosts)
    )
    expected = []
    for _, run in groupby(
        enumerate(high_error_minutes), key=lambda pair: pair[1] - pair[0]
    ):
        episode_minutes = [minute for _, minute in run]
        hosts = [host for minute in episode_minutes for host in minute_buckets[minute]]
        error_hosts = list(filter(None, hosts))
        time_range = timestamp_at(60 * episode_minutes[0]), timestamp_at(
            60 * episode_minutes[-1] + 60
        )
        expected.append(
            (*time_range, len(hosts), len(error_hosts), len(set(error_hosts)))
        )
    assert to_multiset(
        find_error_episodes(requests, slot=60, min_share=0.5)
    ) == to_multiset(expected)


def test_billed_bandwidth_excludes_fourteen_busiest_intervals(spark):
    rows = [
        make_fields_row(seconds=days * 86400 + interval * 300, size=interval + 1)
        for days, num_intervals in enumerate([14, 15, 288])
        for interval in range(num_intervals)
    ]
    peaks_df = compute_daily_peaks(make_timed_requests_df(spark, rows)).orderBy("date")
    assert collect_tuples(peaks_df) == [
        (day(days), timestamp_at(days * 86400), 1, 1, billed_bytes)
        for days, billed_bytes in enumerate([0, 1, 274])
    ]
