"""Readers for the input tables."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.ordering import with_global_row_number
from shelfwise.sources import files, schemas

log = logging.getLogger(__name__)

_EXPORT_TO_CANONICAL = {
    "title": "item_id",
    "review_score": "rating",
    "review_summary": "summary",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name` under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, schema: str, description: str
) -> DataFrame:
    """Read a Parquet file or folder with the given schema, failing if it is missing."""
    files.require_exists(spark, path, description)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from `data_dir` with its declared schema."""
    path = table_path(data_dir, name)
    return read_parquet(spark, path, schemas.INPUT_TABLES[name], f"Table {name}")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*columns).limit(0)


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read existing and newly arriving Parquet files at a path as a stream."""
    if files.is_file(spark, path):
        # The streaming file source accepts a single file only as a glob pattern.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def to_canonical_names(export_df: DataFrame) -> DataFrame:
    """Rename the columns of the review export to item_id, rating and summary."""
    return export_df.withColumnsRenamed(_EXPORT_TO_CANONICAL)


def _is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith((".csv", ".csv.gz"))


def _build_string_columns(
    df: DataFrame, required: dict[str, str], optional: dict[str, str]
) -> list[Column]:
    """Cast the mapped columns to string and rename them. Missing optional columns become ''."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"Expected columns {missing} are missing; found {df.columns}")
    return [
        (F.col(f"`{name}`") if name in df.columns else F.lit(""))
        .cast("string")
        .alias(target)
        for name, target in (required | optional).items()
    ]


def _read_header_lines(spark: SparkSession, path: str) -> set[str]:
    """Return up to three distinct header lines of the files at a path, keeping any trailing CR."""
    lines = spark.read.text(path, lineSep="\n").filter("_metadata.file_block_start = 0")
    position_cols = {
        "file": F.col("_metadata.file_path"),
        "place": F.monotonically_increasing_id(),
    }
    non_empty_lines = lines.filter(~lines.value.isin("", "\r")).withColumns(
        position_cols
    )
    headers = non_empty_lines.groupBy("file").agg(F.min_by("value", "place"))
    return {line for (line,) in headers.drop("file").distinct().take(3)}


def _strip_trailing_cr(df: DataFrame) -> DataFrame:
    """Strip the trailing CR left by splitting CRLF records on LF, and drop blank lines."""
    fields = [F.col(f"`{name}`") for name in df.columns]
    cleaned_cols = []
    for index, field in enumerate(fields):
        is_last = F.coalesce(*fields[index + 1 :], F.lit(None)).isNull()
        trimmed = F.nullif(F.left(field, F.length(field) - 1), F.lit(""))
        value = F.when(is_last & field.endswith("\r"), trimmed).otherwise(field)
        cleaned_cols.append(value.alias(df.columns[index].removesuffix("\r")))
    return df.filter(F.concat_ws(",", *fields) != "\r").select(cleaned_cols)


def _read_csv_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a common header and LF or CRLF line endings, preserving quoted text.

    Spark's line separator auto-detection would also convert CRLF to LF inside quoted fields.
    """
    headers = _read_header_lines(spark, path)
    if len({header.removesuffix("\r") for header in headers}) > 1:
        raise ValueError(f"The CSV files at {path} have different headers")
    df = spark.read.options(**files.CSV_DIALECT).csv(path, multiLine=True, lineSep="\n")
    return (
        _strip_trailing_cr(df) if any(line.endswith("\r") for line in headers) else df
    )


def _add_row_no_in_file_order(df: DataFrame, columns: list[Column]) -> DataFrame:
    sort_keys = {
        "_file": F.col("_metadata.file_path"),
        "_split": F.col("_metadata.file_block_start"),
        "_record": F.monotonically_increasing_id(),
    }
    keyed_df = df.select(
        *columns, *(key.alias(name) for name, key in sort_keys.items())
    )
    numbered_df = with_global_row_number(keyed_df, list(sort_keys), "row_no").drop(
        *sort_keys
    )
    return numbered_df.select("row_no", *numbered_df.columns[:-1])


def read_raw_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw review export with canonical column names, leaving review fields as strings.

    A path that ends in .csv or .csv.gz is read by header name, and its records are numbered in
    file order. Any other path is read as the Parquet export, which already includes row_no.
    """
    files.require_exists(spark, path, "Review export")
    if not _is_csv(path):
        return to_canonical_names(
            spark.read.schema(schemas.REVIEW_EXPORT).parquet(path)
        )
    df = _read_csv_by_header(spark, path)
    columns = _build_string_columns(
        df, schemas.REQUIRED_CSV_COLUMNS, schemas.OPTIONAL_CSV_COLUMNS
    )
    return _add_row_no_in_file_order(df, columns)


def read_cleaned_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned review table with the schema of `read_raw_reviews`, for revalidation.

    review_text_clean is kept if present. Missing summary and review_time columns become empty
    strings, and a table without row_no is numbered in file order. A partially written table raises
    FileNotFoundError.
    """
    description = "Cleaned review table (run the cleaning step first)"
    df = spark.read.parquet(files.current_version_path(spark, path, description))
    required, optional = (
        {name: name for name in columns.values()}
        for columns in (schemas.REQUIRED_CSV_COLUMNS, schemas.OPTIONAL_CSV_COLUMNS)
    )
    columns = _build_string_columns(df, required, optional)
    if "review_text_clean" in df.columns:
        columns.append(F.col("review_text_clean"))
    if "row_no" in df.columns:
        return df.select(F.col("row_no").cast("long"), *columns)
    return _add_row_no_in_file_order(df, columns)


def read_book_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read optional raw book metadata from Parquet or CSV. Return an empty DataFrame if missing."""
    if not files.exists(spark, path):
        log.warning("No book metadata at %s; continuing without it", path)
        return empty_table(spark, schemas.BOOK_CATALOG)
    if not _is_csv(path):
        return spark.read.schema(schemas.BOOK_CATALOG).parquet(path)
    df = _read_csv_by_header(spark, path)
    books = df.select(_build_string_columns(df, schemas.CATALOG_CSV_COLUMNS, {}))
    return books.withColumn("ratings_count", F.col("ratings_count").try_cast("double"))
