"""Test each predefined query against its reference SQL on typical, edge-case and empty tables."""

import re

import pytest

from logtally.plans import (
    archive,
    cleaning,
    log_health,
    rankings,
    traffic,
    trends,
    visits,
)
from tests.support import assert_matches_sql, get_executed_plan

QUERY_CASES = [
    pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in (archive, cleaning, log_health, rankings, traffic, trends, visits)
    for name, query in vars(module).items()
    if callable(query) and hasattr(module, f"{name.upper()}_SQL")
]


@pytest.mark.parametrize("data_dir", ["small_data", "empty_data"], indirect=True)
@pytest.mark.parametrize(("query", "sql"), QUERY_CASES)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize(("query", "sql"), QUERY_CASES)
def test_edge_cases_match_sql_without_broadcast_cross_join_or_python_udf(
    spark, settings, odd_data, query, sql
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = query(spark, odd_data)
    assert_matches_sql(result, odd_data, sql)
    assert not re.search(
        "Broadcast|Cartesian|Python|InPandas", get_executed_plan(result)
    )
