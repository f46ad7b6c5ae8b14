"""Queries that serve and evaluate published recommendation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.cluster import run_in_parallel, materialize
from shelfwise.models.content import fit_item_vectors
from shelfwise.operators import content, exposure, lookups, ranking
from shelfwise.operators.interactions import liked_items
from shelfwise.queries import inputs
from shelfwise.queries.recommender import item_documents
from shelfwise.settings import RecommenderSettings
from shelfwise.sources.tables import read_table

_CUTOFFS = RecommenderSettings.cutoffs


def _read_published_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_lists")


def _load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("user_id", "item_id", "rating", "sentiment_label")
    return materialize(inputs.valid(spark, data_dir).select(*columns))


def _build_item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, _ = fit_item_vectors(item_documents(spark, data_dir))
    return materialize(vectors)


def lookup_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users' top-N recommendations for a batch of lookup requests."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return lookups.answer_lookups(requests, _read_published_lists(spark, data_dir))


def recommended_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who have a recommendation list, numbered in user ID order."""
    return lookups.recommended_users(_read_published_lists(spark, data_dir))


def list_content_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each recommended book by content similarity to the user's review history."""
    ratings, vectors = run_in_parallel(
        spark,
        lambda: _load_ratings(spark, data_dir),
        lambda: _build_item_vectors(spark, data_dir),
    )
    profiles = content.reader_profiles(ratings, vectors)
    return content.with_content_scores(
        _read_published_lists(spark, data_dir), profiles, vectors
    )


def list_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intra-list content diversity for the top 5 and top 10 books of each list."""
    return content.list_diversity(
        _read_published_lists(spark, data_dir),
        _build_item_vectors(spark, data_dir),
        _CUTOFFS,
    )


def user_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and NDCG per user, using their liked books as ground truth."""
    relevant_items = liked_items(inputs.valid(spark, data_dir))
    return ranking.user_metrics(
        _read_published_lists(spark, data_dir), relevant_items, _CUTOFFS
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean precision, recall and NDCG across lists, plus catalog coverage."""
    ratings = _load_ratings(spark, data_dir)
    return ranking.ranking_metrics(
        _read_published_lists(spark, data_dir), liked_items(ratings), ratings, _CUTOFFS
    )


def book_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users each book is recommended to and how many of them liked it."""
    return exposure.book_exposure(
        _read_published_lists(spark, data_dir), _load_ratings(spark, data_dir)
    )
