"""Test the query plan properties required to scale on a large cluster."""

import re
from functools import partial
from unittest import mock

import pytest

from logtally import clean_lines, top_hosts, top_urls
from logtally.models.routes import learn_routes
from logtally.operators.joins import lookup_join
from logtally.plans import rankings, traffic, visits
from logtally.reports import log_health, navigation
from logtally.sources import scratch
from logtally.sources.tables import log_lines
from tests.support import get_executed_plan


def get_window_spec_columns(plan):
    """Return the columns of each window specification, partition columns first."""
    window_specs = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    return {tuple(re.findall(r"(\w+)#\d+", spec)) for spec in window_specs}


def test_report_scans_and_matches_lines_once(spark, small_data):
    plan = get_executed_plan(top_hosts(clean_lines(log_lines(spark, small_data))))
    assert plan.count("FileScan") == 1 and "ReadSchema: struct<value:string>" in plan
    assert plan.count("RLIKE(value") == 1
    assert "partial_count" in plan and "Python" not in plan


def test_top_k_ranks_distinct_counts_and_prunes_before_shuffle(spark, small_data):
    plan = get_executed_plan(rankings.top_urls_per_day(spark, small_data))
    assert "ReadSchema: struct<endpoint:string,date:date>" in plan
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)
    assert re.search(
        r"HashAggregate\(keys=\[date#\d+, hits#\d+L\], functions=\[\]", plan
    )


def test_rank_join_shuffles_only_top_k_candidates(spark, settings, small_data):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(rankings.top_urls_per_day(spark, small_data))
    assert re.search(
        r"Exchange hash.*\n.* Filter coalesce\(\(hits#\d+L >= Subquery", plan
    )
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("data_dir", ["small_data", "large_data"], indirect=True)
def test_lines_are_read_without_a_shuffle_at_any_size(spark, data_dir):
    assert "Exchange" not in get_executed_plan(
        log_lines(spark, data_dir).filter("value = ''")
    )


@pytest.mark.parametrize(
    "query",
    [
        visits.host_sessions,
        traffic.server_error_episodes,
        rankings.top_hosts_by_bytes_per_day,
    ],
)
def test_all_branches_share_one_scan(spark, small_data, query):
    assert get_executed_plan(query(spark, small_data)).count("FileScan") == 1


def test_file_overlap_compares_line_digests(spark, small_data):
    with mock.patch.object(log_health, "overlapping_sets") as mock_overlapping_sets:
        log_health.find_overlapping_files(log_lines(spark, small_data))
    digests_df, _, digest_col, _ = mock_overlapping_sets.call_args.args
    assert digests_df.selectExpr(f"max(octet_length({digest_col}))").first()[0] == 16


def test_filters_are_pushed_down_to_scan(spark, small_data):
    assert "EqualTo(status,404)" in get_executed_plan(
        rankings.top_missing_urls_per_day(spark, small_data)
    )


@pytest.mark.parametrize(
    "query",
    [
        visits.entry_and_exit_pages,
        visits.page_transitions,
        visits.broken_link_sources,
        traffic.host_request_bursts,
    ],
)
def test_windows_are_partitioned_by_host_and_time_block(spark, small_data, query):
    plan = get_executed_plan(query(spark, small_data))
    assert {columns[:2] for columns in get_window_spec_columns(plan)} == {
        ("host", "block")
    }
    assert plan.count("FileScan") == 1


@pytest.fixture
def lopsided(spark, settings):
    """Return requests skewed on date and endpoint, with AQE thresholds lowered to trigger skew handling."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    return spark.range(60_000, numPartitions=8).selectExpr(
        "string(id DIV 2) AS host",
        "'GET' AS method",
        "if(id % 2 = 0, '/', concat('/', md5(string(id)), '.html')) AS endpoint",
        "200 AS status",
        "id AS second",
        "DATE '2024-03-04' AS date",
    )


@pytest.mark.parametrize(
    "report",
    [
        top_urls,
        navigation.aggregate_transitions,
        partial(navigation.compute_page_importance, iterations=2),
        learn_routes,
    ],
)
def test_skewed_join_key_is_split_across_tasks(lopsided, report):
    assert "SortMergeJoin(skew=true)" in get_executed_plan(report(lopsided))


def test_lookup_join_handles_skew_where_plain_join_does_not(lopsided):
    totals = lopsided.groupBy("endpoint").count()
    assert "skew=true" not in get_executed_plan(lopsided.join(totals, "endpoint"))
    assert "skew=true" in get_executed_plan(lookup_join(lopsided, totals, ["endpoint"]))


def make_session(master, checkpoint_dir):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_uses_shared_checkpoint_dir():
    session = make_session("yarn", "hdfs://cluster/shared")
    assert scratch.new_scratch_path(session, "edges").startswith(
        "hdfs://cluster/shared/edges-"
    )
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs://cluster/shared"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_session("yarn", None), "edges")
