"""Read and write CSV, Parquet, JSON and text files on Hadoop-compatible file systems."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Standard CSV: a header row, quotes escaped by doubling, and no whitespace trimming.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Zstandard's fastest level compresses review text much better than Spark's default codec.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
# Spark creates this marker file when a write commits, if the option below is enabled.
SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_CHUNK_BYTES = 1 << 20


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path or glob pattern matches any file or folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is an existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise FileNotFoundError if an input is missing."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} not found at {path}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has a _SUCCESS marker."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def require_complete(spark: SparkSession, folder: str, description: str) -> None:
    """Raise FileNotFoundError if a shelfwise output folder is missing or partially written."""
    if not is_complete(spark, folder):
        raise FileNotFoundError(f"{description} missing or incomplete at {folder}")


def next_version_path(spark: SparkSession, table_path: str) -> str:
    """Return the path for a table's next version, which becomes current once committed."""
    version_paths = glob_paths(spark, f"{table_path}/version-*")
    next_version = int(version_paths[-1].rpartition("-")[2]) + 1 if version_paths else 1
    return f"{table_path}/version-{next_version:09d}"


def current_version_path(spark: SparkSession, table_path: str, description: str) -> str:
    """Return the latest committed version's path, or the root of a committed unversioned table."""
    for folder in reversed([table_path, *glob_paths(spark, f"{table_path}/version-*")]):
        if is_complete(spark, folder):
            return folder
    raise FileNotFoundError(f"{description} missing or incomplete at {table_path}")


def require_input_outside_output(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise ValueError if the input is in the output folder, where an overwrite would delete it."""

    def qualify_path(path: str) -> str:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        return f"{fs.makeQualified(hadoop_path).toString().rstrip('/')}/"

    if qualify_path(input_path).startswith(qualify_path(output_path)):
        raise ValueError(
            f"The output folder {output_path} holds the input {input_path}"
        )


def write_chunks(spark: SparkSession, path: str, chunks: Iterable[bytes]) -> None:
    """Overwrite a file atomically, so readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, target_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop.Path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        for chunk in chunks:
            stream.write(chunk)
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(temp_path, target_path, options)


def read_chunks(spark: SparkSession, path: str) -> Iterator[bytes]:
    """Yield the contents of a file in chunks of up to 1 MiB."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        while chunk := stream.readNBytes(_CHUNK_BYTES):
            yield bytes(chunk)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite a small text file."""
    write_chunks(spark, path, [text.encode()])


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    return b"".join(read_chunks(spark, path)).decode()


def write_json_document(
    spark: SparkSession, path: str, document: dict[str, Any]
) -> None:
    """Overwrite a JSON document."""
    write_text(spark, path, json.dumps(document, indent=2, ensure_ascii=False) + "\n")


def read_json_document(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON document, returning None if the file is missing or not a valid JSON object."""
    if not exists(spark, path):
        return None
    try:
        document = json.loads(read_text(spark, path))
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def read_json_document_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a JSON document as a single-row DataFrame with the given schema."""
    require_exists(spark, path, "Document")
    return spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")


def _build_overwrite_writer(
    df: DataFrame, partition_by: str | None = None
) -> DataFrameWriter:
    writer = df.write.mode("overwrite").option(_SUCCESS_MARKER_CONF, "true")
    if partition_by:
        return writer.partitionBy(partition_by).option(
            "partitionOverwriteMode", "static"
        )
    return writer


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite a folder with JSON Lines files, keeping null fields."""
    _build_overwrite_writer(df).json(path, ignoreNullFields=False)


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite a folder with CSV files, each with a header."""
    _build_overwrite_writer(df, partition_by).options(**CSV_DIALECT, lineSep="\n").csv(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read the output of `write_csv`. Empty strings and nulls are both read back as null."""
    reader = spark.read.options(**CSV_DIALECT, lineSep="\n")
    return reader.csv(
        path, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def write_parquet(
    df: DataFrame, path: str, num_files: int = 0, partition_by: str | None = None
) -> None:
    """Overwrite a Parquet folder. A positive `num_files` sets the number of output files.

    Uses repartition rather than coalesce so that upstream stages keep their parallelism.
    """
    writer = _build_overwrite_writer(
        df.repartition(num_files) if num_files > 0 else df, partition_by
    )
    writer.options(**PARQUET_OPTIONS).parquet(path)
