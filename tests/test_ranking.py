"""Test dense ranking and top-k reports."""

import pytest

from logtally import top_hosts, top_urls
from logtally.operators.ranking import count_daily_hits, with_dense_rank, filter_top_k
from tests.support import (
    to_multiset,
    day,
    get_executed_plan,
    make_request_row,
    make_requests_df,
    collect_tuples,
)


def make_requests_with_counts(counts, days=0):
    """Build ``counts[i]`` request rows for host ``i``, giving each host its own endpoint."""
    return [
        make_request_row(f"h{index}.example", days, f"/{index}")
        for index, count in enumerate(counts)
        for _ in range(count)
    ]


@pytest.mark.parametrize("report", [top_hosts, top_urls])
@pytest.mark.parametrize(
    ("counts", "k", "expected"),
    [
        ([4, 2, 1, 1, 1], 2, [4, 2]),
        ([1, 2, 4, 2, 1], 2, [4, 2, 2]),
        ([4, 4, 2, 1], 2, [4, 4, 2]),
        ([4, 4, 2, 1], 1, [4, 4]),
        ([4, 4, 2, 1], 5000, [4, 4, 2, 1]),
    ],
)
def test_top_k_keeps_k_distinct_counts(spark, report, counts, k, expected):
    rows = report(
        make_requests_df(spark, make_requests_with_counts(counts)), k
    ).collect()
    assert [row.hits for row in rows] == expected


def test_ranks_within_each_day_and_sorts_output(spark):
    requests = (
        make_requests_with_counts([1, 3, 2], 1)
        + make_requests_with_counts([9, 1, 9, 5], 0)
        + make_requests_with_counts([1], None)
    )
    report = top_hosts(make_requests_df(spark, requests), 2)
    assert report.dtypes == [("date", "date"), ("host", "string"), ("hits", "bigint")]
    assert collect_tuples(report) == [
        (None, "h0.example", 1),
        (day(0), "h0.example", 9),
        (day(0), "h2.example", 9),
        (day(0), "h3.example", 5),
        (day(1), "h1.example", 3),
        (day(1), "h2.example", 2),
    ]


def test_dense_rank_has_no_gaps_after_ties(spark):
    counts = count_daily_hits(
        make_requests_df(spark, make_requests_with_counts([4, 4, 2, 1])), "host"
    )
    ranks = with_dense_rank(counts, ["date"]).orderBy("host")
    assert [row.rank for row in ranks.collect()] == [1, 1, 2, 3]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_materialized_levels_produce_same_ranks(
    spark, settings, tmp_path, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    min_date_offset = 1 - day(0).toordinal()
    rows = (
        make_requests_with_counts([4, 4, 2, 1])
        + make_requests_with_counts([1, 2, 3], None)
        + make_requests_with_counts([1], min_date_offset)
    )
    counts = count_daily_hits(make_requests_df(spark, rows), "host")
    ranked = filter_top_k(counts, ["date"], 2, levels_path=str(tmp_path / "levels"))
    assert to_multiset(ranked) == to_multiset(filter_top_k(counts, ["date"], 2))
    assert "Window" not in get_executed_plan(ranked)


def test_top_urls_counts_url_variants_separately_and_includes_errors(spark):
    rows = [
        make_request_row(endpoint=endpoint, status=500)
        for endpoint in ("/a", "/A", "/a/", "/a?x=1")
    ]
    assert top_urls(make_requests_df(spark, rows), 1).count() == 4


@pytest.mark.parametrize("k", [0, -1])
def test_k_below_one_is_rejected(spark, k):
    with pytest.raises(ValueError, match="at least 1"):
        top_hosts(make_requests_df(spark, []), k)
