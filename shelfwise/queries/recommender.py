"""Queries for the hybrid recommender and its individual stages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfwise.cluster import run_in_parallel
from shelfwise.models import ratings, svd
from shelfwise.models.content import ContentModel, fit_item_vectors
from shelfwise.models.hybrid import HybridRecommender
from shelfwise.operators import content, interactions, popularity, ranking
from shelfwise.operators.candidates import CandidatePools, candidate_pools
from shelfwise.operators.splits import TEST, TRAIN, only
from shelfwise.plans import recommender
from shelfwise.plans.preprocessing import preprocess
from shelfwise.plans.project import Project
from shelfwise.queries import inputs
from shelfwise.settings import RecommenderSettings

_DEFAULTS = RecommenderSettings()


def _load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    split_df = interaction_split(spark, data_dir)
    return only(split_df, TRAIN), only(split_df, TEST)


def _build_evaluation_pools(
    train: DataFrame, test: DataFrame, pool_size: int
) -> CandidatePools:
    relevant_df = interactions.liked_items(test)
    return candidate_pools(relevant_df, train, popularity.rank_items(train), pool_size)


def _with_processed_text(
    spark: SparkSession, data_dir: str, rows: DataFrame
) -> DataFrame:
    texts_df = inputs.raw(spark, data_dir).select("row_no", "review_text")
    return inputs.lexicon(spark, data_dir).process(rows.join(texts_df, "row_no"))


def interaction_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter valid reviews to the k-core where every user and item has at least three reviews."""
    return interactions.filter_k_core(inputs.valid(spark, data_dir))


def interaction_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the k-core interactions roughly 80/20 into train and test sets."""
    return interactions.split_interactions(inputs.valid(spark, data_dir))


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse user-item matrix of summed ratings, with contiguous indexes."""
    return interactions.rating_matrix(inputs.valid(spark, data_dir))


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank items by Bayesian average rating."""
    return popularity.rank_items(inputs.valid(spark, data_dir)).drop("sentiment_score")


def item_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's mean sentiment label, scaled to [0, 1]."""
    means_df = popularity.item_means(
        popularity.item_totals(inputs.valid(spark, data_dir))
    )
    return means_df.drop("avg_rating")


def relevant_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each evaluation user with their relevant (highly rated) test items."""
    _, test = _load_train_test(spark, data_dir)
    return interactions.liked_item_lists(interactions.liked_items(test))


def cold_start_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training interactions for each test user and item, and flag cold-start IDs."""
    return interactions.cold_start_ids(interaction_split(spark, data_dir))


def item_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per item from the processed text of its first five reviews."""
    first_reviews_df = content.first_reviews(inputs.valid(spark, data_dir))
    return content.item_documents(
        inputs.lexicon(spark, data_dir).process(first_reviews_df)
    )


def item_content_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalised TF-IDF weights for each item."""
    vectors_df, vectorizer = fit_item_vectors(item_documents(spark, data_dir))
    return vectorizer.term_weights(vectors_df, ["item_id"])


def svd_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an SVD model on the train set, save and reload it, and summarise its components."""
    train, _ = _load_train_test(spark, data_dir)
    model_path = inputs.project(spark, data_dir).path("factors")
    ratings.fit_svd_model(train).save(model_path)
    return ratings.describe_components(ratings.FactorModel.load(spark, model_path))


def svd_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test ratings with SVD, falling back to the mean for cold-start users or items."""
    train, test = _load_train_test(spark, data_dir)
    return ratings.fit_svd_model(train).predict(
        test.drop("sentiment_label", "data_split")
    )


def rating_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the SVD model's test error with a mean-rating baseline."""
    train, test = _load_train_test(spark, data_dir)
    return ratings.fit_svd_model(train).errors(test, "svd")


def observed_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test ratings using biases and latent factors fitted on observed ratings only."""
    train, test = _load_train_test(spark, data_dir)
    return ratings.fit_observed_model(train).predict(
        test.drop("sentiment_label", "data_split")
    )


def approx_svd_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the orthonormal item factors of the unfiltered rating matrix in a few passes."""
    rating_sums_df = interactions.sum_ratings_by_pair(inputs.valid(spark, data_dir))
    return svd.truncated_svd(
        rating_sums_df, _DEFAULTS.latent_factors, svd.NEAR_BEST
    ).item_factors


def candidate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most popular items outside each evaluation user's training history."""
    return _build_evaluation_pools(
        *_load_train_test(spark, data_dir), _DEFAULTS.pool_size
    ).items()


def hybrid_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items per active user using latent factors, sentiment and popularity."""
    add_text = partial(_with_processed_text, spark, data_dir)
    return HybridRecommender.fit(
        interaction_split(spark, data_dir), add_text
    ).recommend()


def content_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items per evaluation user by TF-IDF similarity to their training items."""
    train, test = _load_train_test(spark, data_dir)
    pools, model = run_in_parallel(
        spark,
        partial(_build_evaluation_pools, train, test, _DEFAULTS.pool_size),
        partial(
            ContentModel.fit, train, partial(_with_processed_text, spark, data_dir)
        ),
    )
    return content.content_recommendations(pools, model.profiles, model.vectors)


def popularity_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for a baseline that recommends the most popular unseen items."""
    train, test = _load_train_test(spark, data_dir)
    pools = _build_evaluation_pools(train, test, _DEFAULTS.list_size)
    recs_df = pools.items().withColumnRenamed("pool_position", "list_rank")
    return ranking.ranking_metrics(
        recs_df, interactions.liked_items(test), train, _DEFAULTS.cutoffs
    )


def _train_project(spark: SparkSession, data_dir: str) -> Project:
    project = inputs.project(spark, data_dir)
    preprocess(project)
    recommender.train_recommender(project)
    return project


def train_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the reviews, train and save the hybrid recommender, and return its metrics."""
    return recommender.read_recommender_metrics(_train_project(spark, data_dir))


def trained_list_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the recommender and return the users with precomputed recommendations."""
    return recommender.read_listed_readers(_train_project(spark, data_dir))
