"""Queries that run each operator with production settings on a directory of `NAME.parquet` tables.

Each query takes `(spark, data_dir)`. Long outputs are returned as digests so that two runs can be
compared row by row.
"""

from __future__ import annotations

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.cluster import new_scratch_path, repartition_small_scan
from shelfwise.llm import arrays, line_templates, mixing, quality, simhash, token_store
from shelfwise.llm.frames import KEY
from shelfwise.llm.partial_matching import PartialMatchModel
from shelfwise.llm.repeated_spans import remove_repeats
from shelfwise.llm.sentence_pieces import SentencePieceTokenizer
from shelfwise.llm.word_model import UnigramModel

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few input splits to use all cores."""
    return repartition_small_scan(read_table(spark, data_dir), "doc_id")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    tokenizer = SentencePieceTokenizer(
        spark, tokenizer_file(PIECE_MODEL, tokenizer_dir)
    )
    return tokenizer.round_trip(read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 100+ bytes; return per-document stats and the kept bytes' digest."""
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def orc_token_store(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token ids to ORC and read back each document's offset, token count and checksum."""

    @F.arrow_udf("bigint")
    def checksum(id_lists: pa.Array) -> pa.Array:
        ids, offsets = arrays.to_ragged(id_lists)
        values = ids.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [zlib.crc32(values[a:b]) for a, b in pairwise(offsets)], pa.int64()
        )

    path = new_scratch_path(spark, "tokens")
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    token_store.write_tokens(
        read_table(spark, data_dir), path, tokenizer_path, END_ID, by_word=True
    )
    tokens = token_store.read_tokens(spark, path)
    return tokens.select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its component's minimum id (Hamming distance <= 3)."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines matching recurring templates; return the cleaned text and dropped line count."""
    docs = read_table(spark, data_dir)
    cleaned = line_templates.drop_recurring_lines(docs, count_as="n_dropped_lines")
    return cleaned.select("doc_id", "text", "n_dropped_lines")


def partial_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with PPM and unigram models, both fitted on a 6/7 training split."""
    docs = read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    unigram_model = UnigramModel.fit(docs.filter(~is_held_out))
    base_scores = unigram_model.score(docs).withColumnRenamed("score", "base_score")
    ppm_scores = PartialMatchModel.fit(docs.filter(~is_held_out)).score(docs)
    doc_key = F.struct(*KEY).alias("document")
    deduped_scores = ppm_scores.groupBy(doc_key).agg(
        *(F.min(c).alias(c) for c in ("score", "bits_per_symbol"))
    )
    return (
        base_scores.select("*", doc_key)
        .join(deduped_scores, "document")
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            F.lit(unigram_model.tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            "bits_per_symbol",
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and its rule and isolation forest filter results."""
    statistics = quality.compute_rule_statistics(read_documents(spark, data_dir))
    model = quality.QualityModel.fit(statistics, read_table(spark, data_dir, "labels"))
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return model.verdicts(statistics).select(
        "doc_id", *stat_cols, "base_failed", "kept", "anomaly"
    )


def balanced_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, cycling source weights 1, 2 and 3."""
    docs = read_table(spark, data_dir)
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    exploded_plan = plan.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return exploded_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words
    )
