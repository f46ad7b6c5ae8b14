"""A baseline unigram language model with add-one (Laplace) smoothing."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import arrays
from shelfwise.llm.frames import KEY
from shelfwise.llm.key_tables import count_keys, sum_key_values


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into ASCII-lowercased words and append an empty word as the EOS token."""
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    data, starts = arrays.to_bytes(words)
    starts_with_eos = np.insert(starts, offsets[1:], starts[offsets[1:]])
    return arrays.from_bytes(data, starts_with_eos), offsets + np.arange(len(offsets))


@dataclass(frozen=True)
class UnigramModel:
    """Corpus token counts, covering ASCII-lowercased words and one EOS token per text."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(cls, docs: DataFrame) -> UnigramModel:
        """Count tokens across all rows, including duplicate rows."""
        counts = count_keys(docs, _tokenize, "binary")
        return cls(
            counts, *counts.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
        )

    def score(self, docs: DataFrame, max_broadcast: int = 400_000) -> DataFrame:
        """Return each row's `KEY`, `n_tokens`, `n_known` and `score` (log10 probability)."""
        log_counts = self.counts.withColumn("value", F.log10(F.col("count") + 1))
        log_denominator = math.log10(self.tokens + self.distinct_tokens + 1)
        return sum_key_values(docs, _tokenize, log_counts, max_broadcast).select(
            *KEY,
            F.col("n_keys").alias("n_tokens"),
            (F.col("n_keys") - F.size("unseen")).alias("n_known"),
            (F.col("total") - F.col("n_keys") * log_denominator).alias("score"),
        )
