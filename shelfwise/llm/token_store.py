"""ORC storage for token ids, sorted by document id.

A store is a directory with two ORC tables:

- `tokens`: one row per document. Each file (shard) holds one range of ids in ascending order. ORC
  splits it into stripes that are read in parallel, run-length encodes its integers, and keeps a row
  index and a Bloom filter on `doc_id`, so a lookup skips files, stripes and row groups.
- `shards`: one row per file, with the global offset of its first token. It is written last, so a
  store without it is known to be incomplete.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.arrays import (
    MEGABYTE,
    lengths_to_offsets,
    split_words,
    chunk_by_text_bytes,
)
from shelfwise.llm.frames import WorkerState, text_or_empty
from shelfwise.llm.word_cache import ID_LISTS, WordCache

_TOKEN_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_SHARD_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"
# Latin letters unchanged by Unicode normalisation, and common trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = '.,;:!?")]#$%&*'
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")
_PROBE_WORDS = [
    "a",
    "Word.",
    "camelCase,",
    _LETTERS + _PUNCTUATION,
    "long" * 100 + "!!",
]


@dataclass(frozen=True)
class StoreLayout:
    """ORC settings that control split size and data skipping granularity."""

    stripe_bytes: int = 16 * MEGABYTE
    rows_per_index_entry: int = 1_000
    bloom_false_positive_rate: float = 0.01

    def writer_options(self) -> dict[str, object]:
        """Return the Spark ORC writer options for this layout."""
        return {
            "compression": "zstd",
            # File version 0.12 uses run-length encoding v2 for integers.
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positive_rate,
        }


class _Encoder:
    """Applies a Hugging Face tokenizer to Arrow arrays."""

    def __init__(self, tokenizer_json: str, by_word: bool) -> None:
        # A Spark task has one core, but the library defaults to one thread per core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = None
        if by_word:
            self._spelling = {
                ord(char): self._prepared(char) for char in _LETTERS + _PUNCTUATION
            }
            use_fast_path = self._ids_by_shortcut(_PROBE_WORDS) == self._ids(
                _PROBE_WORDS
            )
            self._words = WordCache(
                self._ids_by_shortcut if use_fast_path else self._ids
            )

    def _prepared(self, char: str) -> str:
        """Apply the normalizer and pre-tokenizer to a single character."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = char if normalizer is None else normalizer.normalize_str(char)
        return (
            text
            if pre_tokenizer is None
            else "".join(dict(pre_tokenizer.pre_tokenize_str(text)))
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _ids_by_shortcut(self, words: list[str]) -> list[list[int]]:
        """Encode like `_ids`, with a fast path that passes plain words directly to the model.

        Valid if preprocessing only maps a plain word's characters and splits off its trailing
        punctuation. The fast path takes a quarter of the time of the full tokenizer pipeline.
        """
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling

        def encode_part(part: str) -> list[int]:
            return [token.id for token in tokenize(part.translate(char_map))]

        matches = list(map(_PLAIN_WORD.fullmatch, words))
        encode_punctuation = cache(encode_part)
        fallback_ids = iter(
            self._ids([word for word, match in zip(words, matches) if not match])
        )
        return [
            encode_part(m[1]) + encode_punctuation(m[2]) if m else next(fallback_ids)
            for m in matches
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._words:
            return self._words.encode(*split_words(texts))
        return pa.array(self._ids(texts.to_pylist()), ID_LISTS)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    by_word: bool = False,
    layout: StoreLayout = StoreLayout(),
) -> None:
    """Encode every text, append `eos_id`, and write a new store at `path`, which must not exist.

    Set `by_word` for a tokenizer that splits on whitespace and discards it: each distinct word is
    then encoded once per worker, with the same result.

    A null or empty text is stored as just `eos_id`. Null ids sort first, rows with equal ids are
    ordered by text, and duplicate rows are preserved. Other columns are not stored.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = WorkerState(
        spark, tokenizer_json, lambda config: _Encoder(config, by_word)
    )
    chunk_bytes = 4 * MEGABYTE if by_word else MEGABYTE // 4

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_offset = 0
        for chunk in chunk_by_text_bytes(batches, chunk_bytes):
            ids = encoder.get().encode(chunk["text"])
            n_tokens = pc.add(ids.value_lengths().cast(pa.int64()), 1)
            offsets = next_offset + lengths_to_offsets(n_tokens.to_numpy())
            next_offset = offsets[-1]
            position_cols = {
                "doc_id": chunk["doc_id"],
                "shard": chunk["shard"],
                "offset": offsets[:-1],
            }
            yield pa.record_batch({**position_cols, "n_tokens": n_tokens, "ids": ids})

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    (
        texts.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(encode_shard, _TOKEN_SCHEMA)
        .withColumn("ids", F.concat("ids", F.array(F.lit(eos_id))))
        .write.options(**layout.writer_options())
        .orc(f"{path}/tokens")
    )
    sizes = sorted(
        _read_token_files(spark, path).groupBy("shard").sum("n_tokens").collect()
    )
    starts = accumulate((size for _, size in sizes), initial=0)
    shards = [(shard, start, size) for (shard, size), start in zip(sizes, starts)]
    spark.createDataFrame(shards, _SHARD_SCHEMA).coalesce(1).write.orc(f"{path}/shards")


def _read_token_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKEN_SCHEMA).orc(f"{path}/tokens")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store as `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Filters on `doc_id` are pushed down to ORC, which prunes by statistics and Bloom filters.
    """
    shards = spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/shards")
    tokens = _read_token_files(spark, path).join(F.broadcast(shards), "shard")
    start = F.col("shard_start") + F.col("offset")
    return tokens.select("doc_id", start.alias("start"), "n_tokens", "ids")
