"""Maintain a table of cleaned reviews from the latest version of each uploaded CSV file.

A small versions table tracks the current uploads, so batches can identify them without scanning
stored reviews. Each batch writes its reviews first, then commits its versions to make them visible.
An empty or rejected version also supersedes earlier versions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.cluster import materialize, scratch_scope
from shelfwise.functions.ratings import SENTIMENT_NAMES
from shelfwise.operators.uploads import clean_uploads, newest_versions, of_versions
from shelfwise.sources import schemas
from shelfwise.sources.stores import UpsertTable
from shelfwise.streaming.common import start, table_folder

_VERSIONS_SCHEMA = "file_name string, upload_id bigint, uploaded_at timestamp"
_MERGE_EVERY = 16


def _open_versions_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{folder}/versions", _VERSIONS_SCHEMA, newest_versions, _MERGE_EVERY
    )


def _open_reviews_table(folder: str, versions: DataFrame) -> UpsertTable:
    """Open the reviews table. Reads and merges keep only reviews that belong to `versions`."""
    spark = versions.sparkSession
    version_filter = partial(of_versions, versions=versions)
    return UpsertTable(
        spark,
        table_folder(folder),
        schemas.CLEANED_UPLOADS,
        version_filter,
        _MERGE_EVERY,
    )


def _filter_newer_versions(
    batch_df: DataFrame, stored_versions: DataFrame
) -> DataFrame:
    version_key = F.struct("uploaded_at", "upload_id")
    existing_df = stored_versions.select("file_name", version_key.alias("stored"))
    joined_df = newest_versions(batch_df).join(existing_df, "file_name", "left")
    return joined_df.filter(
        existing_df.stored.isNull() | (version_key > existing_df.stored)
    ).drop("stored")


def start_refresh(
    uploads: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Replace a file's reviews whenever a newer version arrives. Older versions are not parsed."""

    @scratch_scope()
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        versions_table = _open_versions_table(batch_df.sparkSession, folder)
        stored_versions = versions_table.read()
        new_versions = materialize(_filter_newer_versions(batch_df, stored_versions))
        reviews = clean_uploads(of_versions(batch_df, new_versions))
        _open_reviews_table(folder, stored_versions.unionByName(new_versions)).upsert(
            reviews, batch_id
        )
        versions_table.upsert(new_versions, batch_id)

    return start(uploads.writeStream.foreachBatch(upsert_batch), folder, interval)


def read_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reviews from the current version of each file."""
    return _open_reviews_table(
        folder, _open_versions_table(spark, folder).read()
    ).read()


def read_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's current upload_id with its total and per-sentiment review counts."""
    label = F.col("sentiment_label")
    sentiment_counts = [
        F.count_if(label == value).alias(f"{name.lower()}_count")
        for value, name in enumerate(SENTIMENT_NAMES)
    ]
    versions = _open_versions_table(spark, folder).read()
    by_upload = _open_reviews_table(folder, versions).read().groupBy("upload_id")
    counts = by_upload.agg(F.count("*").alias("review_count"), *sentiment_counts)
    return (
        versions.join(counts, "upload_id", "left")
        .select("file_name", *counts.columns)
        .fillna(0)
    )
