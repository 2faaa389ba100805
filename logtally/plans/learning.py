"""Queries that train and evaluate models. Evaluation metrics are printed to stderr."""

from pyspark.sql import DataFrame, SparkSession

from logtally.models import anomalies, clusters, forecast, next_page, robots, routes
from logtally.operators.cleaning import timed_requests
from logtally.sinks.reports import print_metrics
from logtally.sources.tables import host_labels, log_fields, request_archive


def robot_host_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each host is a robot."""
    requests = timed_requests(log_fields(spark, data_dir))
    result = robots.score_robots(requests, host_labels(spark, data_dir))
    print_metrics(result)
    return result.scores


def human_traffic_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visitors and hits, reporting likely robots separately."""
    requests = timed_requests(log_fields(spark, data_dir))
    return robots.people_and_robots(requests, robot_host_classifier(spark, data_dir))


def host_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's features and its assignment to one of five behaviour clusters."""
    return clusters.cluster_hosts(request_archive(spark, data_dir))


def section_hits_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hits per site section, holding out the archive's last week."""
    backtest = forecast.backtest_sections(request_archive(spark, data_dir))
    print_metrics(backtest)
    return backtest.forecasts


def next_page_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the three most likely next pages for each page, holding out the last week."""
    backtest = next_page.backtest_next_pages(
        timed_requests(log_fields(spark, data_dir))
    )
    print_metrics(backtest)
    return backtest.guesses


def unusual_host_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomalous (host, date) pairs and the reason each was flagged."""
    return anomalies.find_anomalous_host_days(
        timed_requests(log_fields(spark, data_dir))
    )


def url_template_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the site's route templates and return them with their paths and hits."""
    return routes.build_route_catalogue(request_archive(spark, data_dir))


def top_routes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten route templates per day."""
    return routes.get_top_routes(request_archive(spark, data_dir))
