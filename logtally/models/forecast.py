"""Forecast daily hits per site section, top-down.

Small sections are too noisy to estimate their own weekly seasonality, and traffic spikes affect
all sections at once. The site total is therefore forecast first, then allocated by each section's
recent share of traffic.
"""

import datetime
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.urls import extract_site_section
from logtally.operators.cleaning import get_dated_requests
from logtally.operators.ranking import count_hits, sum_hits
from logtally.sources.scratch import checkpoint, materialize

# All training days contribute, with exponentially decaying weights. Half-lives are in logged days.
_SEASONALITY_HALF_LIFE_DAYS = 56
_TREND_HALF_LIFE_DAYS = 10
_SHARE_HALF_LIFE_DAYS = 14
_SAME_WEEKDAY_WEIGHT = 3

_WEIGHTS_SCHEMA = pa.schema(
    {"date": pa.date32(), "target": pa.date32(), "weight": pa.float64()}
)


@dataclass(frozen=True)
class BacktestResult:
    """Forecast and actual hits, with summed absolute errors.

    ``mean_error`` is the error of a baseline that always predicts each section's training mean.
    """

    forecasts: DataFrame
    error: float
    mean_error: float

    def __str__(self) -> str:
        return f"Summed absolute error {self.error:.1f}, against {self.mean_error:.1f} for the mean"


def count_daily_section_hits(requests: DataFrame) -> DataFrame:
    """Count ``hits`` per ``date`` and ``section`` for dated requests with a status below 400."""
    successful_requests = get_dated_requests(requests).filter("status < 400")
    return count_hits(
        successful_requests,
        "date",
        extract_site_section(F.col("endpoint")).alias("section"),
    )


def forecast_sections(
    daily_hits: DataFrame, cutoff_date: datetime.date, horizon_days: int = 7
) -> DataFrame:
    """Return ``forecast_hits`` per section for the ``horizon_days`` after ``cutoff_date``.

    ``daily_hits`` is the output of ``count_daily_section_hits``. Only dates up to and including
    ``cutoff_date`` are used for training, and every section with a hit in that period is forecast.
    """
    training_df = daily_hits.filter(F.col("date") <= cutoff_date)
    daily_totals = dict(sum_hits(training_df, "date").collect())
    target_dates = [
        cutoff_date + datetime.timedelta(offset)
        for offset in range(1, horizon_days + 1)
    ]
    weight_rows = [
        row
        for target_date in target_dates
        for row in _compute_forecast_weights(daily_totals, target_date)
    ]
    weights = daily_hits.sparkSession.createDataFrame(
        pa.Table.from_pylist(weight_rows, _WEIGHTS_SCHEMA)
    )

    contributions = training_df.join(weights, "date").selectExpr(
        "target", "section", "hits * weight AS part"
    )
    forecast_grid = (
        training_df.select("section")
        .distinct()
        .withColumn("target", F.explode(F.lit(target_dates)))
    )
    return (
        contributions.unionByName(forecast_grid.withColumn("part", F.lit(0.0)))
        .groupBy(F.col("target").alias("date"), "section")
        .agg(F.sum("part").alias("forecast_hits"))
    )


def backtest_sections(requests: DataFrame, test_days: int = 7) -> BacktestResult:
    """Hold out the last ``test_days`` of clean ``requests`` and forecast them from earlier days."""
    daily_hits = materialize(count_daily_section_hits(requests), "section-hits")
    first_date, last_date = daily_hits.agg(F.min("date"), F.max("date")).first()
    if last_date is None:
        schema = "date date, section string, actual_hits bigint, forecast_hits double"
        return BacktestResult(
            requests.sparkSession.createDataFrame([], schema), 0.0, 0.0
        )

    cutoff_date = last_date - datetime.timedelta(test_days)
    forecasts = checkpoint(
        forecast_sections(daily_hits, cutoff_date, test_days)
        .join(daily_hits, ["date", "section"], "left")
        .selectExpr(
            "date", "section", "coalesce(hits, 0) AS actual_hits", "forecast_hits"
        )
    )
    training_hits = sum_hits(daily_hits.filter(F.col("date") <= cutoff_date), "section")
    training_mean = F.col("hits") / max((cutoff_date - first_date).days + 1, 1)
    errors = forecasts.join(training_hits, "section").agg(
        F.sum(F.abs(F.col("actual_hits") - F.col("forecast_hits"))).alias("error"),
        F.sum(F.abs(F.col("actual_hits") - training_mean)).alias("mean_error"),
    )
    error, baseline_error = errors.fillna(0).first()
    return BacktestResult(forecasts, error, baseline_error)


def _compute_forecast_weights(
    daily_totals: dict[datetime.date, int], target_date: datetime.date
) -> list[dict]:
    """Compute each training day's per-hit weight in a section's forecast for ``target_date``."""
    if not daily_totals:
        return []
    training_dates = _get_training_dates(daily_totals)
    day_weights = {
        day: 0.5 ** (age / _SHARE_HALF_LIFE_DAYS)
        * (_SAME_WEEKDAY_WEIGHT if day.weekday() == target_date.weekday() else 1)
        for age, day in enumerate(training_dates)
        if day in daily_totals
    }
    series = [
        (age, day.weekday(), daily_totals.get(day, 0))
        for age, day in enumerate(training_dates)
    ]
    scale = _forecast_site_total(series, target_date.weekday()) / sum(
        day_weights.values()
    )
    return [
        {
            "date": day,
            "target": target_date,
            "weight": scale * weight / daily_totals[day],
        }
        for day, weight in day_weights.items()
    ]


def _get_training_dates(daily_totals: dict[datetime.date, int]) -> list[datetime.date]:
    """Return the dates from the last hit back to the first, skipping weeks with no hits.

    A day with no hits counts as zero, but a whole week with no hits is treated as missing data.
    """
    first_date = min(daily_totals)
    last_date = max(daily_totals)
    active_weeks = sorted({(last_date - day).days // 7 for day in daily_totals})
    ages = (age for week in active_weeks for age in range(7 * week, 7 * week + 7))
    return [
        last_date - datetime.timedelta(age)
        for age in ages
        if age <= (last_date - first_date).days
    ]


def _forecast_site_total(
    series: list[tuple[int, int, int]], target_weekday: int
) -> float:
    """Forecast total hits as weekday baseline times recent trend, from ``(age, weekday, hits)``.

    Medians make both estimates robust to holidays and one-day spikes.
    """
    all_observations = [(hits, age) for age, _, hits in series]
    weekday_baselines = [
        _recency_weighted_median(
            [(hits, age) for age, day, hits in series if day == weekday]
            or all_observations,
            _SEASONALITY_HALF_LIFE_DAYS,
        )
        for weekday in range(7)
    ]
    trend_ratios = [
        (hits / weekday_baselines[day], age)
        for age, day, hits in series
        if weekday_baselines[day]
    ]
    return weekday_baselines[target_weekday] * _recency_weighted_median(
        trend_ratios or [(1.0, 0)], _TREND_HALF_LIFE_DAYS
    )


def _recency_weighted_median(
    observations: list[tuple[float, int]], half_life: int
) -> float:
    """Return the weighted median of ``(value, age)`` pairs; weights halve every ``half_life``."""
    sorted_observations = sorted(observations)
    cumulative_weights = list(
        accumulate(0.5 ** (age / half_life) for _, age in sorted_observations)
    )
    return sorted_observations[
        bisect_left(cumulative_weights, cumulative_weights[-1] / 2)
    ][0]
