"""Stop-word removal and lemmatization using lookup tables."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfwise.cluster import materialize
from shelfwise.functions.text import (
    UNICODE_SPACE,
    normalize_text,
    keep_alpha_words,
    plain_words_of_batch,
)
from shelfwise.operators.terms import SLICE_BYTES, text_slices

WORD_RULES_SCHEMA = "word string, replacement string"
MAX_BROADCAST_WORDS = 500_000
MAX_BROADCAST_BYTES = 64 << 20


def word_rules(stop_words: DataFrame, lemma_forms: DataFrame) -> DataFrame:
    """Build one replacement per word: an empty string for a stop word, otherwise its shortest lemma."""
    stop_rules_df = stop_words.select(
        F.col("stop_word").alias("word"), F.lit("").alias("lemma")
    )
    rules_df = stop_rules_df.union(lemma_forms.select("word_form", "lemma")).dropna()
    shortest_lemma = F.min(F.struct(F.length("lemma"), "lemma")).lemma
    replacement = F.trim(F.regexp_replace(shortest_lemma, f"{UNICODE_SPACE}+", " "))
    return rules_df.groupBy("word").agg(replacement.alias("replacement"))


def _rewrite_slice(texts: pa.Array, rules: pa.RecordBatch) -> pa.Array:
    token_lists = pc.split_pattern(texts.fill_null(""), " ")
    tokens = token_lists.flatten()
    rewritten = pc.coalesce(
        rules["replacement"].take(pc.index_in(tokens, rules["word"])), tokens
    )
    is_nonempty = pc.not_equal(rewritten, "")
    prefix_counts = pa.concat_arrays(
        [pa.array([0], pa.int32()), pc.cumulative_sum(is_nonempty.cast(pa.int32()))]
    )
    filtered_lists = pa.ListArray.from_arrays(
        prefix_counts.take(token_lists.offsets), rewritten.filter(is_nonempty)
    )
    return pc.binary_join(filtered_lists, " ")


def _rewrite_batch(
    texts: pa.Array, rules: pa.RecordBatch, is_clean: bool = True
) -> pa.Array:
    # Each slice rebuilds the rules' hash table, so the target slice size is at least the rules' size.
    chunks = (
        texts[rows] for rows in text_slices(texts, max(SLICE_BYTES, rules.nbytes))
    )
    cleaned_chunks = chunks if is_clean else map(plain_words_of_batch, chunks)
    return pa.concat_arrays([_rewrite_slice(chunk, rules) for chunk in cleaned_chunks])


def _rewrite_by_lookup(text: Column, rules: Broadcast, is_clean: bool) -> Column:
    @F.arrow_udf(StringType())
    def rewrite_words(texts: pa.Array) -> pa.Array:
        return _rewrite_batch(texts, rules.value, is_clean)

    return rewrite_words(text)


def _rewrite_by_join(
    df: DataFrame, key: str, clean_text: Column, rules: DataFrame, output_col: str
) -> DataFrame:
    tokens_df = df.select(
        key, F.posexplode(F.split(clean_text, " ")).alias("place", "word")
    )
    rewritten_df = tokens_df.join(rules, "word", "left").withColumn(
        "word", F.coalesce("replacement", "word")
    )
    ordered_tokens = F.sort_array(F.collect_list(F.struct("place", "word"))).word
    texts_df = (
        rewritten_df.filter("word != ''")
        .groupBy(key)
        .agg(F.array_join(ordered_tokens, " ").alias(output_col))
    )
    return df.join(texts_df, key, "left").fillna({output_col: ""})


class Lexicon:
    """Preprocesses text into model input using a `word_rules` table.

    Tables within the broadcast limits are broadcast and applied to Arrow batches by hash lookup,
    avoiding a shuffle (a Spark map column would need a linear scan). Larger tables are joined.
    """

    def __init__(
        self,
        rules: DataFrame,
        decode_entities: bool = True,
        max_broadcast_words: int = MAX_BROADCAST_WORDS,
    ) -> None:
        self.rules = rules
        self.decode_entities = decode_entities
        self._lookup: Broadcast | None = None
        collected_rules = rules.limit(max_broadcast_words + 1).toArrow()
        if (
            collected_rules.num_rows <= max_broadcast_words
            and collected_rules.nbytes <= MAX_BROADCAST_BYTES
        ):
            columns = {
                name: collected_rules[name].combine_chunks()
                for name in collected_rules.column_names
            }
            self._lookup = rules.sparkSession.sparkContext.broadcast(
                pa.record_batch(columns)
            )
        else:
            self.rules = materialize(rules)

    def process(
        self,
        df: DataFrame,
        clean_text: Column | None = None,
        key: str = "row_no",
        output_col: str = "review_text_processed",
    ) -> DataFrame:
        """Remove stop words from `clean_text`, lemmatize it and add the result as `output_col`.

        `clean_text` defaults to the cleaned review_text, and `key` must uniquely identify a row.
        The result is never null: null text produces an empty string.
        """
        is_clean = clean_text is not None
        text = (
            clean_text
            if is_clean
            else normalize_text(F.col("review_text"), self.decode_entities)
        )
        if self._lookup is not None:
            return df.withColumn(
                output_col, _rewrite_by_lookup(text, self._lookup, is_clean)
            )
        words = text if is_clean else keep_alpha_words(text)
        return _rewrite_by_join(df, key, words, self.rules, output_col)

    def differences(
        self, df: DataFrame, key: str = "row_no", **clean_texts: Column
    ) -> DataFrame:
        """Process two named text expressions and return the key and both outputs where they differ."""
        for output_col, clean_text in clean_texts.items():
            df = self.process(df, clean_text, key, output_col)
        first, second = map(F.col, clean_texts)
        # A plain filter would be pushed below the projection, computing both texts twice.
        mismatch = F.when(first != second, F.array(F.struct(first, second)))
        return df.select(key, F.inline(mismatch))
