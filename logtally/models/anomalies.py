"""Detect anomalies in daily host activity."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.clock import seconds_to_date
from logtally.models.features import behaviour_features
from logtally.sources.scratch import checkpoint

# Security-relevant features, mapped to descriptions of unusually high and low values.
SIGNALS = {
    "log_hits": ("many requests", "few requests"),
    "log_hits_per_endpoint": ("repeats the same URLs", "asks for ever new URLs"),
    "log_hits_per_active_minute": ("rapid requests", "slow requests"),
    "log_mean_size": ("large responses", "small responses"),
    "refused_share": ("many refused requests", "few refused requests"),
    "non_get_share": ("many methods besides GET", "few methods besides GET"),
    "asset_share": ("many page assets", "few page assets"),
    "query_share": ("many query strings", "few query strings"),
}
# No per-host baseline: a high refusal rate is suspicious even when it is typical of the host.
_POPULATION_BASELINE_SIGNALS = {"refused_share"}

# Fewer than one in 50,000 host-days would exceed this if the signals were normally distributed.
ANOMALY_THRESHOLD = 6.0
# The covariance is refitted without host-days above this score, so that outliers cannot mask
# each other by inflating it.
_INLIER_THRESHOLD = 4.5
_NUM_REFITS = 2

# Pseudo-count of requests that shrinks each share towards the population mean, so that a host
# whose only request failed does not look like a scanner.
_PRIOR_REQUESTS = 10
# Pseudo-count of days that shrinks each host's baseline towards the population mean.
_PRIOR_DAYS = 3
# Added to each variance, so that a near-constant feature cannot dominate the score.
_VARIANCE_FLOOR = 1e-3


def score_host_days(requests: DataFrame) -> DataFrame:
    """Return ``hits``, ``score`` and ``reason`` per ``date`` and ``host`` in ``timed_requests``.

    Each day's baseline is the mean of the host's other days, shrunk towards the population mean
    when the host has little history. A proxy that is busy every day is therefore normal, while a
    visitor who starts probing is anomalous, as is a host that probes every day. ``score`` is the
    Mahalanobis distance from the baseline, using the covariance of the inliers; ``reason``
    describes the feature with the largest standardized residual.
    """
    dated_requests = requests.withColumn("date", seconds_to_date(F.col("second")))
    residuals = checkpoint(
        _compute_residuals(
            checkpoint(behaviour_features(dated_requests, "date", "host"))
        )
    )
    covariance = _estimate_covariance(residuals)
    for _ in range(_NUM_REFITS):
        covariance = _estimate_covariance(
            residuals.filter(_mahalanobis_distance(covariance) <= _INLIER_THRESHOLD)
        )
    score = _mahalanobis_distance(covariance)
    reason = _describe_largest_residual(np.sqrt(np.diag(covariance)))
    return residuals.select(
        "date", "host", "hits", score.alias("score"), reason.alias("reason")
    )


def find_anomalous_host_days(
    requests: DataFrame, min_score: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``score_host_days`` that score above ``min_score``, highest first."""
    anomalies = score_host_days(requests).filter(F.col("score") > min_score)
    return anomalies.orderBy(F.desc("score"), "date", "host")


def _compute_residuals(host_days: DataFrame) -> DataFrame:
    """Subtract the baseline from each signal. Per-host baselines are leave-one-out."""
    population_means = (
        host_days.agg(*[F.avg(name).alias(name) for name in SIGNALS]).fillna(0).first()
    )

    def build_centred_sql(name: str) -> str:
        shrinkage_factor = (
            f"hits / (hits + {_PRIOR_REQUESTS})" if name.endswith("_share") else "1"
        )
        return (
            f"({name} - ({population_means[name]:.17e})) * {shrinkage_factor} AS {name}"
        )

    host_window = Window.partitionBy("host")
    effective_days = F.count("*").over(host_window) + (_PRIOR_DAYS - 1)
    baselines = {
        name: (F.sum(name).over(host_window) - F.col(name)) / effective_days
        for name in SIGNALS
    }
    return host_days.selectExpr(
        "date", "host", "hits", *map(build_centred_sql, SIGNALS)
    ).withColumns(
        {
            name: F.col(name) - baselines[name]
            for name in SIGNALS
            if name not in _POPULATION_BASELINE_SIGNALS
        }
    )


def _estimate_covariance(residuals: DataFrame) -> np.ndarray:
    moment_exprs = [f"coalesce(avg({a} * {b}), 0)" for a in SIGNALS for b in SIGNALS]
    moments = np.reshape(
        residuals.selectExpr(*moment_exprs).first(), (len(SIGNALS), len(SIGNALS))
    )
    return moments + _VARIANCE_FLOOR * np.eye(len(SIGNALS))


def _mahalanobis_distance(covariance: np.ndarray) -> Column:
    whitened_exprs = [
        " + ".join(
            f"{name} * {weight:.17e}" for name, weight in zip(SIGNALS, row, strict=True)
        )
        for row in np.linalg.inv(np.linalg.cholesky(covariance))
    ]
    return F.sqrt(F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs)))


def _describe_largest_residual(stddevs: np.ndarray) -> Column:
    candidates = [
        f"struct(abs({name}) / {stddev:.17e} AS size, if({name} > 0, '{high}', '{low}') AS text)"
        for (name, (high, low)), stddev in zip(SIGNALS.items(), stddevs, strict=True)
    ]
    return F.expr(f"greatest({', '.join(candidates)}).text")
