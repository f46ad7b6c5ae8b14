"""Queries for text preprocessing, feature extraction and train/validation/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.cluster import materialize, repartition_small_scan
from shelfwise.functions.text import clean_basic, clean_full
from shelfwise.models import tfidf
from shelfwise.models.sentiment import TEXT_COLUMN
from shelfwise.operators import splits
from shelfwise.operators.terms import approx_top_terms, document_terms
from shelfwise.plans.preprocessing import preprocess, read_splits
from shelfwise.plans.project import CLEANED, RAW
from shelfwise.plans.training import run_cleaning
from shelfwise.queries import inputs
from shelfwise.settings import PRIMARY_FEATURES, SENTIMENT_PROFILES

_RAW_TEXT_COLUMNS = ("review_text", "summary", "review_time")


def materialize_split_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the processed text and labels of valid reviews for reuse, and assign splits."""
    texts_df = inputs.processed(spark, data_dir).select(
        "row_no", "sentiment_label", TEXT_COLUMN
    )
    return splits.stratified_split(materialize(texts_df))


def clean_text_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise raw text to lower-case words, decoding HTML entities and removing URLs and tags."""
    raw_df = repartition_small_scan(inputs.raw(spark, data_dir), "row_no")
    return raw_df.select(
        "row_no", clean_full(raw_df.review_text).alias("review_text_clean")
    )


def processed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid review's text after cleaning, stop word removal and lemmatisation."""
    return inputs.processed(spark, data_dir).select("row_no", TEXT_COLUMN)


def mode_text_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews whose processed text differs between training modes, with both versions."""
    return inputs.lexicon(spark, data_dir).differences(
        inputs.load_valid_texts(spark, data_dir),
        text_without_worker=clean_full(F.col("review_text")),
        text_with_worker=clean_basic(F.col("review_text")),
    )


def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each unigram and bigram per review."""
    return document_terms(inputs.processed(spark, data_dir), TEXT_COLUMN, "row_no")


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms, undercounting each by at most 1e-6 of the total count."""
    return approx_top_terms(
        inputs.processed(spark, data_dir), TEXT_COLUMN, PRIMARY_FEATURES.max_terms
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split valid reviews 70/15/15 into train, validation and test sets, stratified by label."""
    labels_df = inputs.valid(spark, data_dir).select("row_no", "sentiment_label")
    return splits.stratified_split(materialize(labels_df))


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and balanced class weights for each split and label."""
    return splits.class_balance(inputs.valid(spark, data_dir))


def preprocess_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare training data from the raw export and return the three saved splits."""
    project = inputs.project(spark, data_dir)
    preprocess(project, RAW)
    return read_splits(project).drop(*_RAW_TEXT_COLUMNS)


def preprocess_from_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job, prepare training data from its output, and return the saved splits."""
    project = inputs.project(spark, data_dir)
    run_cleaning(project)
    preprocess(project, CLEANED)
    return read_splits(project).drop(*_RAW_TEXT_COLUMNS)


def sentiment_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the sentiment vocabulary and its IDF weights on the train set."""
    train = splits.only(materialize_split_texts(spark, data_dir), splits.TRAIN)
    return tfidf.fit_vocabulary(train, TEXT_COLUMN, PRIMARY_FEATURES)


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalised TF-IDF weights for each review using the train set vocabulary."""
    texts_df = materialize_split_texts(spark, data_dir)
    vectorizer = tfidf.Vectorizer.fit(
        splits.only(texts_df, splits.TRAIN), TEXT_COLUMN, PRIMARY_FEATURES
    )
    return vectorizer.term_weights(
        vectorizer.transform(texts_df, TEXT_COLUMN), ["row_no", "data_split"]
    )


def tfidf_profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vocabulary and feature matrix sizes across the primary and fallback profiles."""
    train = splits.only(materialize_split_texts(spark, data_dir), splits.TRAIN)
    return tfidf.compare_profiles(train, TEXT_COLUMN, SENTIMENT_PROFILES)
