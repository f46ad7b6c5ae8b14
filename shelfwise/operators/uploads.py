"""Process review CSV uploads stored as rows of upload_id, file_name, uploaded_at and csv_text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import csv_text
from shelfwise.operators.validation import (
    MIN_TEXT_LENGTH,
    validate_reviews,
    with_clean_text,
)
from shelfwise.ordering import first_per_group
from shelfwise.sources.schemas import REQUIRED_CSV_COLUMNS, REVIEW_CSV_COLUMNS

VERSION_COLUMNS = ("file_name", "upload_id", "uploaded_at")


def newest_versions(uploads: DataFrame) -> DataFrame:
    """Return metadata for the latest version of each file, breaking ties by highest upload_id."""
    newest_first = [F.desc("uploaded_at"), F.desc("upload_id")]
    return first_per_group(
        uploads.select(*VERSION_COLUMNS), ["file_name"], newest_first
    )


def of_versions(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Filter to the given uploads. No text is shuffled if `versions` is small and materialized."""
    return rows.join(versions.select("upload_id"), "upload_id", "left_semi").select(
        rows.columns
    )


def check_headers(uploads: DataFrame) -> DataFrame:
    """Return each upload's verdict ('empty', 'unrecognised', 'incomplete', 'ok') and missing columns."""
    headers = uploads.withColumn("header", csv_text.parse_header(F.col("csv_text")))
    expected = F.lit(list(REVIEW_CSV_COLUMNS))
    missing = F.coalesce(F.array_except(expected, "header"), expected)
    verdict = (
        F.when(F.col("header").isNull(), "empty")
        .when(F.size(missing) == len(REVIEW_CSV_COLUMNS), "unrecognised")
        .when(
            F.arrays_overlap(missing, F.lit(list(REQUIRED_CSV_COLUMNS))), "incomplete"
        )
        .otherwise("ok")
    )
    return headers.select(
        "upload_id",
        "file_name",
        verdict.alias("verdict"),
        missing.alias("missing_columns"),
    )


def parse_uploads(
    uploads: DataFrame, keep: Sequence[str] = ("upload_id",)
) -> DataFrame:
    """Parse each CSV record into a raw review by header name, passing through the `keep` columns.

    Files missing a required column produce no rows. Missing optional columns become empty strings.
    """
    text = F.col("csv_text")
    headers = uploads.withColumn("header", csv_text.parse_header(text))
    positions = {
        f"{column}_at": F.array_position("header", name).cast("int")
        for name, column in REVIEW_CSV_COLUMNS.items()
    }
    has_required = (
        F.least(*(f"{column}_at" for column in REQUIRED_CSV_COLUMNS.values())) > 0
    )
    records = headers.withColumns(positions).select(
        *keep,
        *positions,
        F.posexplode(F.when(has_required, csv_text.split_records(text))).alias(
            "record_no", "record"
        ),
    )
    # Split inside a generator so downstream filters do not re-evaluate the split for every column.
    parsed = records.filter(F.col("record_no") > 0).select(
        *keep,
        *positions,
        F.explode(F.array(csv_text.fields(F.col("record")))).alias("fields"),
    )
    review_cols = [
        F.when(F.col(position) > 0, F.get("fields", F.col(position) - 1))
        .otherwise("")
        .alias(column)
        for position, column in zip(positions, REVIEW_CSV_COLUMNS.values())
    ]
    return parsed.select(*keep, *review_cols)


def clean_uploads(
    uploads: DataFrame,
    keep: Sequence[str] = ("file_name", "upload_id"),
    min_text_length: int = MIN_TEXT_LENGTH,
) -> DataFrame:
    """Parse the uploads and return their valid reviews, labelled and cleaned."""
    return with_clean_text(
        validate_reviews(parse_uploads(uploads, keep), min_text_length)
    )
