"""Predict the pages that a visitor opens next, for prefetching."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.clock import seconds_to_date
from logtally.operators.joins import lookup_join
from logtally.operators.ranking import count_hits, sum_hits
from logtally.reports.navigation import get_page_transitions
from logtally.sources.scratch import checkpoint, materialize

# Weight of the folder-level prior, as a pseudo-count of transitions from the page itself.
_FOLDER_WEIGHT = 10.0


@dataclass(frozen=True)
class NextPageBacktestResult:
    """Predictions, with total and correctly predicted test transitions for the pages they cover."""

    guesses: DataFrame
    test_moves: int
    guessed_moves: int

    @property
    def hit_rate(self) -> float | None:
        return self.guessed_moves / self.test_moves if self.test_moves else None

    def __str__(self) -> str:
        hit_rate = self.hit_rate or 0
        return f"{self.guessed_moves} of {self.test_moves} test moves guessed: {hit_rate:.1%}"


def predict_next_pages(transitions: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` predictions per source page as ``page``, ``position``, ``next_page``.

    Uses a first-order Markov model with smoothing. Most pages have few outgoing transitions, so
    their counts are blended with their folder's transition distribution. The most popular targets
    sitewide fill any remaining positions. Self-transitions are never predicted.

    Args:
        transitions: ``from_page``, ``to_page`` and their number of ``hits``.
        k: The number of predictions per page, ranked best first.
    """
    transition_counts = sum_hits(transitions, "from_page", "to_page")
    pages = transitions.select("from_page", _folder_col()).distinct()
    # Take one extra candidate at each level, in case one is the source page itself.
    candidate_limit = k + 1
    popular_targets = (
        sum_hits(transitions, "to_page")
        .orderBy(F.desc("hits"), "to_page")
        .take(candidate_limit)
    )

    # A page's observed targets get their folder score regardless of folder rank. Other targets
    # have only the folder score, so only the folder's top candidates need to be considered.
    folder_scores = _compute_folder_scores(transitions)
    page_candidates = lookup_join(
        transition_counts.select("*", _folder_col()),
        folder_scores,
        ["folder", "to_page"],
    ).selectExpr("from_page", "to_page", "hits + score AS score")
    folder_rank = F.row_number().over(
        Window.partitionBy("folder").orderBy(F.desc("score"), "to_page")
    )
    top_folder_targets = folder_scores.withColumn("place", folder_rank).filter(
        F.col("place") <= candidate_limit
    )
    folder_candidates = lookup_join(pages, top_folder_targets, ["folder"]).drop(
        "folder", "place"
    )
    sitewide_candidates = pages.select(
        "from_page",
        F.posexplode(
            F.lit([row.to_page for row in popular_targets]).cast("array<string>")
        ),
    ).toDF("from_page", "popularity", "to_page")

    rank_window = Window.partitionBy("from_page").orderBy(
        F.desc_nulls_last("score"), F.asc_nulls_last("popularity"), "to_page"
    )
    return (
        page_candidates.unionByName(folder_candidates)
        .unionByName(sitewide_candidates, allowMissingColumns=True)
        .filter("to_page <> from_page")
        .groupBy("from_page", "to_page")
        .agg(F.max("score").alias("score"), F.min("popularity").alias("popularity"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= k)
        .selectExpr("from_page AS page", "position", "to_page AS next_page")
    )


def backtest_next_pages(
    requests: DataFrame, test_days: int = 7, k: int = 3
) -> NextPageBacktestResult:
    """Evaluate on the last ``test_days`` of ``timed_requests``, training on earlier transitions."""
    date = seconds_to_date(F.col("second")).alias("date")
    transitions = materialize(
        count_hits(get_page_transitions(requests), date, "from_page", "to_page"),
        "moves",
    )
    last_date = transitions.agg(F.max("date")).first()[0]
    is_test = F.datediff(F.lit(last_date), "date") < test_days

    predictions = checkpoint(predict_next_pages(transitions.filter(~is_test), k))
    predictions_by_page = predictions.groupBy(F.col("page").alias("from_page")).agg(
        F.collect_list("next_page").alias("guessed")
    )
    test_count, correct_count = (
        lookup_join(transitions.filter(is_test), predictions_by_page, ["from_page"])
        .agg(
            F.sum("hits"), F.expr("sum(if(array_contains(guessed, to_page), hits, 0))")
        )
        .first()
    )
    return NextPageBacktestResult(predictions, test_count or 0, correct_count or 0)


def _folder_col() -> Column:
    """Extract the first two folder levels of ``from_page``, such as ``/news/sport/``."""
    return F.regexp_extract("from_page", "^(?:[^/]*+/){0,3}", 0).alias("folder")


def _compute_folder_scores(transitions: DataFrame) -> DataFrame:
    target_counts = sum_hits(transitions, _folder_col(), "to_page")
    folder_totals = sum_hits(transitions, _folder_col()).withColumnRenamed(
        "hits", "leaving"
    )
    score = F.col("hits") / F.col("leaving") * _FOLDER_WEIGHT
    return lookup_join(target_counts, folder_totals, ["folder"]).select(
        "folder", "to_page", score.alias("score")
    )
