"""Shared input loaders for the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.cluster import new_scratch_path, repartition_small_scan
from shelfwise.operators import validation
from shelfwise.operators.lexicon import Lexicon, word_rules
from shelfwise.plans.project import Project
from shelfwise.settings import RecommenderSettings, Settings
from shelfwise.sources.tables import read_raw_reviews, read_table, table_path


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw reviews."""
    return read_raw_reviews(spark, table_path(data_dir, "book_reviews"))


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid reviews."""
    return validation.validate_reviews(raw(spark, data_dir))


def load_valid_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid reviews, repartitioning small inputs to parallelize text processing."""
    return validation.validate_reviews(
        repartition_small_scan(raw(spark, data_dir), "row_no")
    )


def lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Build a lexicon from the stop-word and lemma tables in `data_dir`."""
    tables = (
        read_table(spark, data_dir, name) for name in ("stop_words", "lemma_forms")
    )
    return Lexicon(word_rules(*tables))


def processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid reviews and add the `review_text_processed` column."""
    return lexicon(spark, data_dir).process(load_valid_texts(spark, data_dir))


def project(spark: SparkSession, data_dir: str) -> Project:
    """Create a project on `data_dir` with an empty output directory and no interaction minimum."""
    paths = (
        table_path(data_dir, name)
        for name in ("book_reviews", "stop_words", "lemma_forms")
    )
    settings = Settings(recommender=RecommenderSettings(min_interactions=0))
    return Project(spark, new_scratch_path(spark, "project"), *paths, settings)
