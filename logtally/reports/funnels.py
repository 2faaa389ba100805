"""Session funnel analysis over ``timed_requests``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.clock import floor_to_interval, seconds_to_date
from logtally.operators.columns import add_optimizer_barrier
from logtally.operators.joins import lookup_join
from logtally.reports.sessions import SESSION_GAP_SECONDS, with_session_number
from logtally.sources.scratch import materialize

_SESSION_KEYS = ["host", "session_number"]


def compute_session_funnel(
    requests: DataFrame, steps: Sequence[Column], gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count the sessions that reach each funnel ``step`` (1-based), by session start date.

    A session reaches a step at its earliest matching request strictly after it reached the
    previous step. ``conversion`` is relative to the previous step's sessions (all sessions for the
    first step) and is null if there were none. Each step uses a join and a min aggregation, so a
    large session, such as a proxy's, is never collected in one task.
    """
    if not steps:
        raise ValueError("A funnel needs at least one step")
    # Requests matching no step only affect sessionization, so reduce them to one row per time slot.
    flagged_requests = requests.withColumn("fits", F.array(*steps))
    spans = flagged_requests.groupBy(
        "host",
        floor_to_interval(F.col("second"), gap_seconds).alias("slot"),
        "fits",
        F.when(F.array_contains("fits", True), F.col("second")).alias("moment"),
    ).agg(F.min("second").alias("first"), F.max("second").alias("last"))
    events = materialize(
        with_session_number(add_optimizer_barrier(spans), gap_seconds), "funnel"
    )

    sessions_at_step = events.groupBy(_SESSION_KEYS).agg(
        seconds_to_date(F.min("first")).alias("date"),
        (F.min("first") - 1).alias("since"),
    )
    step_completions = sessions_at_step.select("date", F.lit(0).alias("step"))
    for step in range(len(steps)):
        matching_events = events.filter(F.col("fits")[step]).select(
            *_SESSION_KEYS, "moment"
        )
        sessions_at_step = (
            lookup_join(matching_events, sessions_at_step, _SESSION_KEYS)
            .filter("moment > since")
            .groupBy(*_SESSION_KEYS, "date")
            .agg(F.min("moment").alias("since"))
        )
        step_completions = step_completions.union(
            sessions_at_step.select("date", F.lit(step + 1))
        )

    step_counts = F.array(
        *(F.count_if(F.col("step") == step) for step in range(len(steps) + 1))
    )
    return (
        step_completions.groupBy("date")
        .agg(step_counts.alias("counts"))
        .selectExpr("*", f"explode(sequence(1, {len(steps)})) AS step")
        .selectExpr(
            "date",
            "step",
            "counts[step] AS sessions",
            "try_divide(counts[step], counts[step - 1]) AS conversion",
        )
    )
