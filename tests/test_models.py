"""Evaluate models on held-out data and on synthetic cases with known results."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from logtally.models import anomalies, clusters, forecast, next_page, routes
from logtally.operators.cleaning import timed_requests
from logtally.plans import cleaning, learning
from logtally.plans.visits import VIEW_TABLES
from logtally.sources.tables import log_fields, request_archive
from tests.support import (
    to_multiset,
    day,
    make_fields_row,
    make_df,
    make_request_row,
    make_requests_df,
    collect_tuples,
    fetch_sql_rows,
    make_timed_requests_df,
)

QUERIES = [
    learning.robot_host_classifier,
    learning.human_traffic_per_day,
    learning.host_behavior_clusters,
    learning.section_hits_forecast,
    learning.next_page_model,
    learning.unusual_host_days,
    learning.url_template_discovery,
    learning.top_routes_per_day,
]


@pytest.mark.parametrize("query", QUERIES)
def test_models_handle_edge_case_and_empty_tables(spark, odd_data, empty_data, query):
    edge_case_df = query(spark, odd_data)
    empty_df = query(spark, empty_data)
    rows = collect_tuples(edge_case_df)
    assert rows and all(
        math.isfinite(v) for row in rows for v in row if isinstance(v, float)
    )
    assert empty_df.dtypes == edge_case_df.dtypes and not collect_tuples(empty_df)


@pytest.mark.parametrize(
    ("query", "figures"),
    [
        (learning.robot_host_classifier, r"ROC curve on the test hosts: [01]\.\d+"),
        (
            learning.section_hits_forecast,
            r"error [1-9][\d.]+, against [1-9][\d.]+ for the mean",
        ),
        (learning.next_page_model, r"[1-9]\d* of \d+ test moves guessed: [\d.]+%"),
        (
            cleaning.clean_extracted_fields,
            r"after, [1-9]\d* dropped; missing values: host [1-9]",
        ),
    ],
)
def test_run_metrics_are_written_to_stderr(spark, small_data, capsys, query, figures):
    query(spark, small_data)
    assert re.search(figures, capsys.readouterr().err)


@pytest.mark.parametrize(
    "data_dir", ["small_data", "large_data", "odd_data"], indirect=True
)
def test_clusters_are_compact_and_converged(spark, data_dir):
    hosts = learning.host_behavior_clusters(spark, data_dir).toPandas()
    features = np.c_[
        np.log(hosts.hits),
        np.log(hosts.endpoints),
        hosts.error_share,
        hosts.non_get_share,
    ]
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    cluster_ids, assignments = np.unique(hosts.cluster, return_inverse=True)
    centroids = np.array(
        [points[hosts.cluster == cluster].mean(axis=0) for cluster in cluster_ids]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert set(cluster_ids) <= set(range(5)) and hosts.host.is_unique
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.97
    assert (
        distances[np.arange(len(assignments)), assignments].sum()
        <= (points**2).sum() / 2
    )


@pytest.mark.parametrize("kinds", [1, 2])
def test_fewer_distinct_host_profiles_than_clusters(spark, kinds):
    rows = [
        make_request_row(f"h{number}", status=200 + 300 * (number % kinds))
        for number in range(6)
    ]
    actual = clusters.cluster_hosts(make_requests_df(spark, rows)).collect()
    assert len({(row.error_share, row.cluster) for row in actual}) == kinds
    assert len({row.cluster for row in actual}) == kinds


def test_forecast_outperforms_mean_baseline(spark, large_data):
    backtest = forecast.backtest_sections(request_archive(spark, large_data))
    rows = backtest.forecasts.collect()
    assert backtest.error == pytest.approx(
        sum(abs(r.actual_hits - r.forecast_hits) for r in rows)
    )
    assert backtest.error <= 0.7 * backtest.mean_error
    assert set(Counter(row.section for row in rows).values()) == {7}


def test_forecast_learns_weekly_seasonality_from_training_data_only(spark):
    weekday_hits = [5, 5, 5, 5, 5, 1, 0]
    train_rows = [
        make_request_row(days=n, endpoint="/a/")
        for n in range(28)
        for _ in range(weekday_hits[n % 7])
    ]
    test_rows = [make_request_row(days=34, endpoint="/a/")] * 99 + [
        make_request_row(days=30, endpoint="/new/")
    ]
    backtest = forecast.backtest_sections(
        make_requests_df(spark, train_rows + test_rows)
    )
    rows = sorted(backtest.forecasts.collect())
    assert [row[:3] for row in rows] == [
        (day(n), "a", 99 * (n == 34)) for n in range(28, 35)
    ]
    assert [row.forecast_hits for row in rows] == pytest.approx(weekday_hits)
    assert backtest.mean_error == pytest.approx(99 + 5 * sum(weekday_hits) / 7)


def test_forecast_ignores_outlier_date_from_clock_reset(spark):
    rows = [make_request_row(days=days) for days in [-8000, *range(21), *range(21)]]
    forecasts = forecast.backtest_sections(make_requests_df(spark, rows)).forecasts
    assert [row.forecast_hits for row in forecasts.collect()] == pytest.approx([2] * 7)


def test_forecast_outperforms_mean_baseline_after_long_gap(spark):
    weekday_hits = [9, 9, 9, 9, 9, 3, 2]
    rows = [
        make_request_row(days=n)
        for n in [*range(123), *range(213, 220)]
        for _ in range(weekday_hits[n % 7])
    ]
    backtest = forecast.backtest_sections(make_requests_df(spark, rows))
    assert backtest.error == pytest.approx(0, abs=1e-9) and backtest.mean_error > 10


def test_forecast_is_empty_without_training_data(spark):
    assert forecast.backtest_sections(
        make_requests_df(spark, [make_request_row()])
    ).forecasts.isEmpty()


def test_next_page_model_outperforms_popularity_baseline(spark, small_data):
    transitions = fetch_sql_rows(
        small_data,
        f"WITH {VIEW_TABLES} SELECT from_page, to_page, date > max(date) OVER () - 7 FROM moves",
    )
    train_pairs = [
        (source, target) for source, target, is_test in transitions if not is_test
    ]
    target_counts = Counter(target for _, target in train_pairs)
    backtest = next_page.backtest_next_pages(
        timed_requests(log_fields(spark, small_data))
    )
    predictions = defaultdict(dict)
    for page, position, prediction in backtest.guesses.collect():
        predictions[page][prediction] = position

    assert predictions.keys() == {source for source, _ in train_pairs}
    for page, positions in predictions.items():
        assert sorted(positions.values()) == [1, 2, 3]
        assert positions.keys() <= target_counts.keys() - {page}
    test_pairs = [
        (source, target)
        for source, target, is_test in transitions
        if is_test and source in predictions
    ]
    num_correct = sum(target in predictions[source] for source, target in test_pairs)
    assert (backtest.test_moves, backtest.guessed_moves) == (
        len(test_pairs),
        num_correct,
    )
    assert num_correct >= 1.5 * sum(
        target in dict(target_counts.most_common(3)) for _, target in test_pairs
    )


def test_predictions_match_brute_force_smoothed_scores(spark):
    rng = random.Random(0)
    pages = [f"/{folder}/{number}.html" for folder in "abc" for number in range(12)]
    transitions = Counter(tuple(rng.sample(pages, 2)) for _ in range(300))
    folder_transitions = Counter(
        (source[:3], target) for source, target in transitions.elements()
    )
    folder_totals = Counter(source[:3] for source, _ in transitions.elements())

    def compute_smoothed_score(page, target):
        return (
            transitions[page, target]
            + 10 * folder_transitions[page[:3], target] / folder_totals[page[:3]]
        )

    rows = [(*pair, hits) for pair, hits in transitions.items()]
    transitions_df = make_df(
        spark, rows, "from_page string, to_page string, hits bigint"
    )
    for page, position, prediction in next_page.predict_next_pages(
        transitions_df
    ).collect():
        scores = sorted(
            compute_smoothed_score(page, target) for target in pages if target != page
        )
        assert compute_smoothed_score(page, prediction) == pytest.approx(
            scores[-position]
        )


def test_returns_fewer_predictions_only_when_candidates_are_exhausted(spark):
    transitions = [("/a/", "/b/", 1), ("/b/", "/a/", 5), ("/c/", "/b/", 1)]
    transitions_df = make_df(
        spark, transitions, "from_page string, to_page string, hits bigint"
    )
    assert to_multiset(next_page.predict_next_pages(transitions_df)) == to_multiset(
        [("/a/", 1, "/b/"), ("/b/", 1, "/a/"), ("/c/", 1, "/b/"), ("/c/", 2, "/a/")]
    )


def test_behavior_change_is_more_anomalous_than_steady_high_volume(spark):
    def make_host_day_rows(host, days, hits, status=200):
        return [
            make_fields_row(host, days * 86400 + 70 * n, f"/{n}.html", status)
            for n in range(hits)
        ]

    rows = make_host_day_rows("h0", 20, 60, status=404)
    for days in range(20):
        rows += make_host_day_rows("proxy", days, 300)
        rows += [
            row
            for n in range(20)
            for row in make_host_day_rows(f"h{n}", days, 2 + (n + days) % 7)
        ]
    first, second = anomalies.find_anomalous_host_days(
        make_timed_requests_df(spark, rows), min_score=0
    ).take(2)
    assert (first.date, first.host, first.reason) == (
        day(20),
        "h0",
        "many refused requests",
    )
    assert first.score > 3 * second.score


def test_detects_all_anomalies_when_incidents_are_numerous(spark):
    def make_host_day_rows(host, days, hits, status=200, method="GET"):
        seconds = range(days * 86400, days * 86400 + 70 * hits, 70)
        return [
            make_fields_row(host, second, f"/{second}.html", status, method=method)
            for second in seconds
        ]

    baseline = [
        make_host_day_rows(f"h{n}", days, 2 + (n + days) % 7)
        for n in range(150)
        for days in range(14)
    ]
    probes = [
        make_host_day_rows(f"h{n}", 14, 12 + n % 30, status=404) for n in range(100)
    ]
    floods = [
        make_host_day_rows(f"h{n}", 15, 80, method="POST") for n in range(100, 140)
    ]
    recurring_scans = [
        make_host_day_rows("scanner", days, 20, status=403) for days in range(10)
    ]
    rows = [
        row
        for host_day_rows in baseline + probes + floods + recurring_scans
        for row in host_day_rows
    ]
    detected = anomalies.find_anomalous_host_days(
        make_timed_requests_df(spark, rows)
    ).collect()
    assert len(detected) == 150
    assert all(row.date >= day(14) or row.host == "scanner" for row in detected)


def test_detects_probing_host_days_in_sample_data(spark, large_data):
    probing_host_days = fetch_sql_rows(
        large_data,
        f"""WITH {VIEW_TABLES} SELECT date, host FROM timed GROUP BY ALL
        HAVING count(DISTINCT endpoint) FILTER (status BETWEEN 400 AND 499) >= 10
            AND 2 * count(*) FILTER (status BETWEEN 400 AND 499) >= count(*)""",
    )
    scored = anomalies.score_host_days(
        timed_requests(log_fields(spark, large_data))
    ).collect()
    detected = {row[:2] for row in scored if row.score > anomalies.ANOMALY_THRESHOLD}
    assert len(detected.intersection(probing_host_days)) >= 0.99 * len(
        probing_host_days
    )
    assert len(detected) <= 0.1 * len(scored)


def learn_path_templates(spark, rows):
    return dict(
        routes.learn_routes(make_requests_df(spark, rows)).drop("hits").collect()
    )


def test_keeps_static_paths_and_templates_high_cardinality_segments(spark):
    names = "news guides help about jobs press terms contact-us privacy shop team faq".split()
    static_paths = [
        pattern.format(name)
        for pattern in ("/{}", "/{}.html", "/account/{}")
        for name in names
    ]
    user_paths = [
        f"/users/{first}{last}" for first in names for last in names[:7] + names[8:]
    ]
    probes = ["/.env", *(f"/account/{name}x" for name in names)]
    rows = [make_request_row(endpoint=path) for path in static_paths + user_paths]
    rows += [
        make_request_row(endpoint=path, status=404) for path in [*probes, "/users/gone"]
    ]
    assert learn_path_templates(spark, rows) == {
        **dict(zip(static_paths, static_paths)),
        **dict.fromkeys([*user_paths, "/users/gone"], "/users/{slug}"),
        **dict.fromkeys(probes, routes.UNMATCHED),
    }


def test_random_404_probes_do_not_change_templates(spark, small_data):
    rng = random.Random(0)
    rows = collect_tuples(request_archive(spark, small_data))
    original_templates = learn_path_templates(spark, rows)
    for path in rng.choices(sorted(original_templates), k=10_000):
        segments = path.split("/")
        segments[rng.randrange(len(segments))] = "".join(
            rng.choices("abcdefgh12-", k=7)
        )
        rows.append(make_request_row(endpoint="/".join(segments), status=404))
    assert original_templates.items() <= learn_path_templates(spark, rows).items()
    assert routes.build_route_catalogue(
        make_requests_df(spark, rows)
    ).toPandas().hits.sum() == len(rows)


def test_routes_are_learned_from_variable_segments(spark):
    expected = {
        "/items/{id}/edit": [f"/items/{number}/edit?x=1" for number in (7, 50, 2020)],
        "/blog/{year}/{slug}.html": [
            f"/blog/{2020 + n % 4}/story-{n}.html" for n in range(20)
        ],
        "/blog/{year}/index.html": [f"/blog/{2020 + n}/index.html" for n in range(4)],
        "/users/{hash}": [f"/users/{n}bcdef0123456789" for n in range(3)],
        "/archive/{date}/": [f"/archive/2024-03-0{n}/" for n in (1, 2, 3)],
        "/{slug}/setup.php": [f"/guess{n}/setup.php" for n in range(12)],
    }
    for static_path in ("/", "/help/faq", "/help/terms", "/help/404", "*", "", "/{x}"):
        expected[static_path] = [static_path]
    rows = [
        make_request_row(endpoint=endpoint)
        for paths in expected.values()
        for endpoint in paths
    ]
    requests = make_requests_df(spark, rows)
    catalogue = routes.build_route_catalogue(requests).select("template", "paths")
    assert dict(catalogue.collect()) == {
        route: len(paths) for route, paths in expected.items()
    }
    assert collect_tuples(routes.get_top_routes(requests, 1)) == [
        (day(0), "/blog/{year}/{slug}.html", 20, 20)
    ]


def test_routes_reduce_cardinality_and_preserve_total_hits(spark, large_data):
    catalogue = learning.url_template_discovery(spark, large_data).toPandas()
    assert catalogue.hits.sum() == request_archive(spark, large_data).count()
    assert len(catalogue) < catalogue.paths.sum() / 20
