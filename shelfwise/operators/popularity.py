"""Per-book scores from ratings and sentiment labels."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.cluster import materialize_with_metrics
from shelfwise.ordering import with_global_row_number

ITEM_TOTALS_SCHEMA = (
    "item_id string, review_count bigint, rating_sum double, label_sum bigint"
)
# The review count quantile at which a book's mean and the global mean have equal weight.
_PRIOR_WEIGHT_QUANTILE = 0.75


def add_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per book."""
    sum_exprs = [
        F.sum(name).alias(name) for name in ("review_count", "rating_sum", "label_sum")
    ]
    return totals.groupBy("item_id").agg(*sum_exprs)


def item_totals(reviews: DataFrame) -> DataFrame:
    """Compute each book's review count, rating sum and sentiment label sum."""
    return reviews.groupBy("item_id").agg(
        F.count("*").alias("review_count"),
        F.sum("rating").alias("rating_sum"),
        F.sum("sentiment_label").alias("label_sum"),
    )


def item_means(totals: DataFrame) -> DataFrame:
    """Compute each book's mean rating and sentiment_score (0 if all negative, 1 if all positive)."""
    review_count = F.col("review_count")
    return totals.select(
        "item_id",
        (F.col("rating_sum") / review_count).alias("avg_rating"),
        review_count,
        (F.col("label_sum") / review_count / 2).alias("sentiment_score"),
    )


def item_scores(totals: DataFrame, is_stored: bool = False) -> DataFrame:
    """Return `item_means` with popularity_score_raw and popularity_score added.

    The raw score is a Bayesian average: the fewer reviews a book has, the more its mean rating
    shrinks towards the mean over all books. popularity_score min-max scales it to [0, 1], and is 0
    if all books tie. The totals are read three times, from a scratch table unless `is_stored` is set.
    """
    # The exact percentile keeps one counter per distinct count: fewer than sqrt(2n) for n reviews.
    metric_exprs = {
        "rating": F.avg("avg_rating"),
        "credible_count": F.percentile("review_count", _PRIOR_WEIGHT_QUANTILE),
    }
    means_df = item_means(totals)
    if is_stored:
        metrics = dict(zip(metric_exprs, means_df.agg(*metric_exprs.values()).first()))
    else:
        means_df, metrics = materialize_with_metrics(means_df, **metric_exprs)
    count = F.col("review_count")
    prior_weight = metrics["credible_count"] or 0.0
    raw_score = (
        count * F.col("avg_rating") + prior_weight * (metrics["rating"] or 0.0)
    ) / (count + prior_weight)
    min_score, max_score = means_df.agg(F.min(raw_score), F.max(raw_score)).first()
    is_constant = min_score is None or math.isclose(min_score, max_score, rel_tol=1e-13)
    scaled_score = (
        F.lit(0.0) if is_constant else (raw_score - min_score) / (max_score - min_score)
    )
    return means_df.withColumns(
        {"popularity_score_raw": raw_score, "popularity_score": scaled_score}
    )


def popularity_order() -> list[Column]:
    """Return sort keys that put the most popular books first.

    Scores are rounded to nine decimal places so that floating-point noise does not affect the order.
    """
    return [
        F.round("popularity_score", 9).desc(),
        F.desc("review_count"),
        F.asc("item_id"),
    ]


def rank_items(reviews: DataFrame) -> DataFrame:
    """Return `item_scores` for the reviewed books with a one-based popularity_rank."""
    return with_global_row_number(
        item_scores(item_totals(reviews)), popularity_order(), "popularity_rank"
    )
