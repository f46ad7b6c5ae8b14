"""Queries that read, validate and clean reviews, uploads and the book catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.cluster import new_scratch_path, repartition_small_scan
from shelfwise.operators import catalog, popularity, uploads, validation
from shelfwise.ordering import with_global_row_number
from shelfwise.plans import cleaning
from shelfwise.queries import inputs
from shelfwise.sources.tables import read_book_catalog, read_table, table_path

_CORE_COLUMNS = ("item_id", "user_id", "rating", "sentiment_label")


def valid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment-labelled reviews with both IDs, a finite rating and long enough text."""
    return inputs.valid(spark, data_dir)


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw reviews by validation outcome: valid, or the rejection reason."""
    return validation.build_reject_report(inputs.raw(spark, data_dir))


def sample_reviews(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Return a reproducible random sample of valid reviews for cheaper experiments."""
    sample_df = validation.sample_reviews(inputs.valid(spark, data_dir), fraction)
    return sample_df.select("row_no", *_CORE_COLUMNS)


def cap_reviews(
    spark: SparkSession, data_dir: str, max_rows: int = 120_000
) -> DataFrame:
    """Return the first `max_rows` valid reviews, numbered in file order."""
    capped_df = validation.cap_reviews(inputs.valid(spark, data_dir), max_rows)
    numbered_df = with_global_row_number(
        capped_df.select("row_no", *_CORE_COLUMNS), ["row_no"], "review_position"
    )
    return numbered_df.select("row_no", "review_position", *_CORE_COLUMNS)


def preprocess_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the review export and return its output table."""
    export_path = table_path(data_dir, "book_reviews")
    return cleaning.clean_reviews(
        spark, export_path, new_scratch_path(spark, "cleaned")
    )


def upload_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file's header and report any missing columns."""
    return uploads.check_headers(read_table(spark, data_dir, "review_uploads"))


def read_review_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded CSV files into string columns with canonical names."""
    return uploads.parse_uploads(
        repartition_small_scan(
            read_table(spark, data_dir, "review_uploads"), "upload_id"
        )
    )


def preprocess_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the latest upload of each file and return its output table."""
    uploads_path = table_path(data_dir, "review_uploads")
    return cleaning.clean_uploads(
        spark, uploads_path, new_scratch_path(spark, "cleaned")
    )


def load_book_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the optional book metadata, normalising its join key to match the reviews."""
    return catalog.normalize_catalog(
        read_book_catalog(spark, table_path(data_dir, "book_catalog"))
    )


def reviews_with_book_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid reviews with book authors and categories, keeping one row per review."""
    catalog_df = load_book_catalog(spark, data_dir)
    enriched_df = catalog.with_book_details(inputs.valid(spark, data_dir), catalog_df)
    return enriched_df.select(
        "row_no", "item_id", "rating", "in_catalog", "authors", "categories"
    )


def top_books_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular reviewed books in each catalogue category."""
    scores_df = popularity.item_scores(
        popularity.item_totals(inputs.valid(spark, data_dir))
    )
    return catalog.top_books_by_category(scores_df, load_book_catalog(spark, data_dir))
