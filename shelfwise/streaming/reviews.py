"""Streaming jobs that clean and aggregate raw reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators import popularity
from shelfwise.operators.validation import validate_reviews, with_clean_text
from shelfwise.sources import schemas
from shelfwise.sources.stores import UpsertTable
from shelfwise.streaming.common import start, table_folder


def start_cleaning(
    raw: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append valid, labelled and cleaned reviews to a Parquet table with exactly-once semantics."""
    writer = with_clean_text(validate_reviews(raw)).writeStream.format("parquet")
    return start(writer.option("path", table_folder(folder)), folder, interval)


def read_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reviews committed by `start_cleaning`."""
    return spark.read.schema(schemas.CLEANED_REVIEWS).parquet(table_folder(folder))


def _open_totals_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(
        spark,
        table_folder(folder),
        popularity.ITEM_TOTALS_SCHEMA,
        popularity.add_totals,
    )


def start_item_totals(
    raw: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain running totals per book. Batches replayed after a restart are not double-counted."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _open_totals_table(batch_df.sparkSession, folder).upsert(
            popularity.item_totals(batch_df), batch_id
        )

    ratings = validate_reviews(raw).select("item_id", "rating", "sentiment_label")
    return start(ratings.writeStream.foreachBatch(upsert_batch), folder, interval)


def read_item_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return current scores per book. Popularity depends on all books, so is computed on read."""
    return popularity.item_scores(
        _open_totals_table(spark, folder).read(), is_stored=True
    ).select(
        "item_id", "review_count", "avg_rating", "sentiment_score", "popularity_score"
    )
