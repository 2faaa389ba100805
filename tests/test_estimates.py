"""Test sketch estimates against exact counts, including groups large enough to force approximation."""

from bisect import bisect_left, bisect_right

import pytest

from logtally.plans import estimates as plans
from logtally.plans.shared_sql import PARSING_CTES
from logtally.reports import estimates
from tests.support import collect_tuples, fetch_sql_rows


def test_url_visitors(spark, data_dir):
    sql = "SELECT date, endpoint, count(*), count(DISTINCT host) FROM request_archive GROUP BY ALL"
    exact = {row[:3]: row[3] for row in fetch_sql_rows(data_dir, sql)}
    actual = {
        row[:3]: row[3]
        for row in collect_tuples(plans.approx_daily_url_visitors(spark, data_dir))
    }
    assert actual == pytest.approx(exact, rel=0.05)


def test_rolling_visitors(spark, data_dir):
    sql = """
        SELECT d.date, count(DISTINCT host) FILTER (r.date = d.date),
            count(DISTINCT host) FILTER (r.date > d.date - 7), count(DISTINCT host)
        FROM (SELECT DISTINCT date FROM request_archive) d
        JOIN request_archive r ON r.date BETWEEN d.date - 27 AND d.date GROUP BY ALL ORDER BY 1
    """
    actual = sorted(collect_tuples(plans.approx_rolling_visitors(spark, data_dir)))
    for estimate, exact in zip(actual, fetch_sql_rows(data_dir, sql), strict=True):
        assert estimate[0] == exact[0]
        assert estimate[1:] == pytest.approx(exact[1:], rel=0.05)


def test_heavy_hitter_hosts(spark, data_dir):
    sql = """
        SELECT date, host, count(*), sum(count(*)) OVER (PARTITION BY date)
        FROM request_archive GROUP BY date, host
    """
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(plans.approx_heavy_hosts(spark, data_dir))
    }
    for date, host, hits, day_hits in fetch_sql_rows(data_dir, sql):
        if (date, host) in actual:
            assert hits >= 0.005 * day_hits
            assert actual.pop((date, host)) == (
                pytest.approx(hits, abs=0.005 * day_hits),
                day_hits,
            )
        else:
            assert hits < 0.01 * day_hits
    assert not actual


def test_size_quantiles(spark, data_dir):
    sql = f"WITH {PARSING_CTES} SELECT date, status, list(content_size) FROM requests GROUP BY ALL"
    groups = {
        (date, status): sorted(sizes)
        for date, status, sizes in fetch_sql_rows(data_dir, sql)
    }
    for date, status, hits, *quantiles in collect_tuples(
        plans.approx_size_quantiles(spark, data_dir)
    ):
        sizes = groups.pop((date, status))
        assert hits == len(sizes) and quantiles == sorted(quantiles)
        for probability, size in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert size in sizes
            assert bisect_left(sizes, size) / hits <= probability + 0.005
            assert bisect_right(sizes, size) / hits >= probability - 0.005
    assert not groups


@pytest.fixture
def crowd(spark):
    """Return one million requests on one day from three frequent hosts and 654,000 single-request hosts."""
    return spark.range(1_000_000, numPartitions=8).selectExpr(
        "DATE '2024-03-04' AS date",
        "'/' AS endpoint",
        "200 AS status",
        "id * 2 + 9007199254740993 AS content_size",
        """CASE WHEN id % 1000 < 332 THEN 'proxy' WHEN id % 1000 < 342 THEN 'one percent'
            WHEN id % 1000 < 346 THEN 'too light' ELSE string(id) END AS host""",
    )


def test_visitor_estimates_at_high_cardinality(crowd):
    assert estimates.estimate_daily_url_visitors(
        crowd
    ).first().visitors == pytest.approx(654_003, rel=0.03)
    sketches = estimates.build_daily_visitor_sketches(crowd)
    assert len(sketches.first().sketch) < 17_000
    _, *visitors = estimates.estimate_rolling_visitors(sketches).first()
    assert visitors == pytest.approx([654_003] * 3, rel=0.03)


def test_heavy_hitter_hosts_at_high_cardinality(crowd):
    actual = dict(
        estimates.find_heavy_hitter_hosts(crowd)
        .select("host", "estimated_hits")
        .collect()
    )
    assert actual == pytest.approx({"proxy": 332_000, "one percent": 10_000}, abs=2500)


def test_quantiles_are_observed_sizes_at_high_cardinality(crowd):
    row = estimates.estimate_size_quantiles(crowd).first()
    offsets = [size - 9007199254740993 for size in (row.p50, row.p90, row.p99)]
    assert all(offset % 2 == 0 for offset in offsets)
    assert [offset / 2e6 for offset in offsets] == pytest.approx(
        [0.5, 0.9, 0.99], abs=0.005
    )
