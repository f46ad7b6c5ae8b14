"""Queries that run the streaming jobs until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.cluster import new_scratch_path
from shelfwise.queries.sentiment import save_naive_bayes
from shelfwise.sources.schemas import INPUT_TABLES
from shelfwise.sources.tables import to_canonical_names, read_stream, table_path
from shelfwise.streaming import reviews, scoring, uploads


def _read_input_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_stream(
        spark, table_path(data_dir, table_name), INPUT_TABLES[table_name]
    )


def stream_preprocess_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, label and clean the review stream, and return the output table."""
    output_dir = new_scratch_path(spark, "stream")
    raw_df = to_canonical_names(_read_input_stream(spark, data_dir, "book_reviews"))
    reviews.start_cleaning(raw_df, output_dir).awaitTermination()
    return reviews.read_cleaned(spark, output_dir)


def stream_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the review stream by item and return the current item scores."""
    output_dir = new_scratch_path(spark, "stream")
    raw_df = to_canonical_names(_read_input_stream(spark, data_dir, "book_reviews"))
    reviews.start_item_totals(raw_df, output_dir).awaitTermination()
    return reviews.read_item_scores(spark, output_dir)


def stream_upload_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream uploads, keeping the latest version of each file, and return a per-file summary."""
    output_dir = new_scratch_path(spark, "stream")
    uploads.start_refresh(
        _read_input_stream(spark, data_dir, "review_uploads"), output_dir
    ).awaitTermination()
    return uploads.read_file_summary(spark, output_dir)


def stream_sentiment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save naive Bayes, score each streamed request once, and return the predictions."""
    output_dir = new_scratch_path(spark, "stream")
    model_path = save_naive_bayes(spark, data_dir)
    requests_df = _read_input_stream(spark, data_dir, "sentiment_requests")
    scoring.start_scoring(requests_df, model_path, output_dir).awaitTermination()
    return scoring.read_predictions(spark, output_dir)
