"""Descriptive statistics for the review data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.cluster import materialize
from shelfwise.operators import profile
from shelfwise.plans.profiling import profile_reviews
from shelfwise.queries import inputs


def _load_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.compute_text_stats(inputs.load_valid_texts(spark, data_dir))


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profiling job, which writes all profile tables, and return the summary statistics."""
    return profile_reviews(inputs.project(spark, data_dir))


def profile_summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the summary statistics as six numbered lines without writing a full profile."""
    text_stats = materialize(_load_text_stats(spark, data_dir).drop("review_words"))
    return profile.format_summary_lines(profile.basic_stats(text_stats))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per review column, before and after validation."""
    return profile.missing_values(inputs.raw(spark, data_dir))


def duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate reviews with the same user, book, rating and text."""
    return profile.find_duplicate_reviews(
        profile.compute_text_stats(inputs.valid(spark, data_dir))
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid reviews per rating value."""
    return profile.rating_distribution(inputs.valid(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid reviews per sentiment label to show class imbalance."""
    return profile.label_distribution(inputs.valid(spark, data_dir))


def review_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and exact quartiles of review word counts."""
    return profile.review_length_summary(_load_text_stats(spark, data_dir))


def review_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of review word counts with 50 equal-width bins."""
    return profile.review_length_histogram(_load_text_stats(spark, data_dir))


def reviews_per_key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and exact quartiles of reviews per user and per book."""
    return profile.reviews_per_key_summary(inputs.valid(spark, data_dir))


def sentiment_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three reviews for each sentiment: negative, neutral and positive."""
    reviews = inputs.valid(spark, data_dir).select("row_no", "rating", "review_text")
    return profile.sentiment_examples(reviews)


def approx_basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and book counts per sentiment and overall in a single pass."""
    return profile.approx_basic_stats(inputs.valid(spark, data_dir))


def approx_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of review length and of reviews per user and per book."""
    text_stats = _load_text_stats(spark, data_dir).select(
        "user_id", "item_id", "review_words"
    )
    return profile.approx_profile_quantiles(materialize(text_stats))
