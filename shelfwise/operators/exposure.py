"""Per-book exposure in stored recommendation lists, alongside review statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.cluster import run_in_parallel, materialize_with_metrics
from shelfwise.functions.common import ratio_or_zero
from shelfwise.operators.interactions import liked_items
from shelfwise.operators.popularity import rank_items


def book_exposure(
    recommendations: DataFrame, reviews: DataFrame, cutoff: int = 10
) -> DataFrame:
    """Return one row per book that is reviewed, or recommended at a rank from 1 to `cutoff`.

    Duplicate (user, book) recommendations count once, at their best rank. liked_readers counts the
    listed_readers who rated the book highly, and exposure_share is its share of all recommendations.
    """
    pair_keys = ["user_id", "item_id"]
    top_k_df = recommendations.filter(F.col("list_rank").between(1, cutoff))
    deduplicated_df = top_k_df.groupBy(*pair_keys).agg(
        F.min("list_rank").alias("list_rank")
    )
    liked_df = liked_items(reviews).withColumn("is_liked", F.lit(True))
    book_stats_df = (
        deduplicated_df.join(liked_df, pair_keys, "left")
        .groupBy("item_id")
        .agg(
            F.count("*").alias("listed_readers"),
            F.avg("list_rank").alias("mean_rank"),
            F.count("is_liked").alias("liked_readers"),
        )
    )
    popularity_df, (exposure_df, metrics) = run_in_parallel(
        recommendations.sparkSession,
        lambda: rank_items(reviews).select(
            "item_id", "review_count", "popularity_rank"
        ),
        lambda: materialize_with_metrics(
            book_stats_df, entries=F.sum("listed_readers")
        ),
    )
    return (
        popularity_df.join(exposure_df, "item_id", "full")
        .fillna(0, ["review_count", "listed_readers", "liked_readers"])
        .withColumn(
            "exposure_share",
            ratio_or_zero("listed_readers", F.lit(metrics["entries"] or 0)),
        )
    )
