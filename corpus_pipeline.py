"""Five-stage pipeline that turns raw documents into a source-weighted, tokenized corpus.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All stages
except the last preserve their input columns, regardless of name. Text is never truncated, null
text is treated as empty, null ids and sources are valid values, and empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.cluster import release_materialized, scratch_scope
from shelfwise.llm import line_templates, mixing, quality, queries, simhash
from shelfwise.llm.frames import checkpoint
from shelfwise.llm.sentence_pieces import SentencePieceTokenizer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or the isolation forest.

    Null and empty texts fail the minimum word count. Duplicate rows are kept or dropped together.
    """
    return quality.drop_low_quality(docs, queries.read_table(spark, sf_dir, "labels"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring line templates and drop documents that contain only boilerplate.

    Each template is kept in its first document, so a large near-duplicate group is not removed
    entirely. Small groups keep their shared lines, so the next stage can still match them.
    Identical texts and duplicate rows get identical results. `n_chars` is recomputed if present.
    """
    cleaned_df = line_templates.drop_recurring_lines(
        docs, keep_first=True, keep_emptied=False
    )
    if "n_chars" in docs.columns:
        return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))
    return cleaned_df


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping a single row with the lowest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, with source weights cycling through 1, 2 and 3.

    Copies keep their `doc_id`. Duplicate rows are each sampled the same number of times.
    """
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )
    return mixing.apply_mix(docs, plan)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece `ids`, `n_tokens` and `lossless` (whether the ids decode to the text).

    Existing columns with these names are overwritten. Returns one row per input row.
    """
    encoded_df = SentencePieceTokenizer(
        spark, queries.tokenizer_file(queries.PIECE_MODEL)
    ).round_trip(docs)
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    new_columns = {"n_tokens": F.size("ids").cast("long"), "lossless": is_lossless}
    return encoded_df.withColumns(new_columns).drop("decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing to Parquet after each stage."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope() as retain:
            result_df = retain(checkpoint(stage(spark, docs, sf_dir)))
        release_materialized(docs)
        docs = result_df
    return docs
