"""Regression tests for runtime, memory and disk usage that also verify correctness."""

import random
import re
from itertools import combinations_with_replacement, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfwise.functions import text
from shelfwise.functions.vectors import SparseRows, to_numpy
from shelfwise.models import tfidf
from shelfwise.models.row_blocks import row_blocks
from shelfwise.operators import interactions, lexicon
from shelfwise.operators.splits import stratified_split
from shelfwise.sources import files
from tests.support import assert_rows_equal, configured

WORDS = ["".join(letters) for letters in product("bdklmn", "aeiou", "rstv", "aeiou")]


def random_texts(count):
    rng = random.Random(5)
    return pa.array([" ".join(rng.choices(WORDS, k=100)) for _ in range(count)])


def get_stored_bytes(df):
    return sum(Path.from_uri(uri).stat().st_size for uri in df.inputFiles())


@pytest.fixture
def plainly_stored(spark, tmp_path):
    """Return a DataFrame of texts written to Parquet with Spark's default settings."""
    path = str(tmp_path / "plain")
    spark.createDataFrame(pa.table({"text": random_texts(2_000)})).coalesce(
        1
    ).write.parquet(path)
    return spark.read.parquet(path)


def test_clean_basic_skips_single_space_separators(spark):
    texts = ["".join(chars) for chars in product("a ,\né", repeat=5)]
    df = spark.createDataFrame([(raw,) for raw in texts], "raw string")

    cleaned = dict(df.select("raw", text.clean_basic(df.raw)).collect())

    assert cleaned == {raw: " ".join(re.findall("[a-z]+", raw)) for raw in texts}
    assert re.findall(text._IRREGULAR_SEPARATOR, "a fine book, and  a long one") == [
        ", ",
        "  ",
    ]


def test_lexicon_plan_avoids_separator_regex(spark):
    texts = [None, "", *("".join(chars) for chars in product("az `{é", repeat=4))]
    df = spark.createDataFrame([(raw,) for raw in texts], "review_text string")
    rules_df = spark.createDataFrame([("a", "")], lexicon.WORD_RULES_SCHEMA)

    processed_df = lexicon.Lexicon(rules_df).process(df)

    expected_tokens = {raw: re.findall("[a-z]{2,}|z", raw or "") for raw in texts}
    assert dict(processed_df.collect()) == {
        raw: " ".join(expected_tokens[raw]) for raw in texts
    }
    assert (
        text._IRREGULAR_SEPARATOR
        not in processed_df._jdf.queryExecution().optimizedPlan().toString()
    )


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_word_extraction_handles_any_batch_slice(kind):
    texts = pa.array(["end", ", so  it\n", None, "", "?!", " 1a2b", "z"], kind)
    expected = ["end", "so it", "", "", "", "a b", "z"]

    for start, end in combinations_with_replacement(range(len(texts) + 1), 2):
        assert text.plain_words_of_batch(texts[start:end]) == pa.array(
            expected[start:end], kind
        )


def test_stratified_split_hashes_each_row_once(spark):
    reviews_df = spark.range(60).selectExpr(
        "id AS row_no", "int(id % 3) AS sentiment_label"
    )

    split_df = stratified_split(reviews_df)

    split_counts = dict(split_df.groupBy("data_split").count().collect())
    assert split_counts == {"train": 42, "validation": 9, "test": 9}
    assert split_df._jdf.queryExecution().optimizedPlan().toString().count("md5(") == 1


def test_write_parquet_compresses_text_better_than_spark_defaults(
    spark, plainly_stored, tmp_path
):
    files.write_parquet(plainly_stored, str(tmp_path / "output"))
    output_df = spark.read.parquet(str(tmp_path / "output"))

    assert_rows_equal(output_df, plainly_stored)
    assert get_stored_bytes(output_df) < 0.8 * get_stored_bytes(plainly_stored)


def test_row_block_batch_size_does_not_grow_with_row_count(spark):
    def build_sparse_rows(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            row_indices = np.flatnonzero((ids % 2 == 1) & (ids > 100))
            yield SparseRows(
                len(ids), row_indices, ids[row_indices] % 3, ids[row_indices] * 1.0
            ), ids

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def compute_label_weighted_sum(rows, labels, ones):
        return rows.times(ones) @ labels

    def measure_max_batch_bytes(num_rows):
        with row_blocks(spark.range(0, num_rows, 1, 1), 1, build_sparse_rows) as blocks:
            total = blocks.sum(compute_label_weighted_sum, np.ones((1, 3)), (1,))
            assert total.tolist() == [sum(n * n for n in range(101, num_rows, 2))]
            return max(
                blocks.packed.mapInArrow(get_batch_sizes, "size long").collect()
            ).size

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        assert measure_max_batch_bytes(2_000) <= measure_max_batch_bytes(200)


def test_k_core_pruning_cascades_without_copying_node_ids(monkeypatch):
    def make_edge_batch(user, item, user_slack, item_slack, num_rows=1):
        values = ("u" + user * 500, "i" + item * 500, user_slack, item_slack)
        column_names = ["user_node", "item_node", "user_slack", "item_slack"]
        return pa.record_batch([[value] * num_rows for value in values], column_names)

    def to_numpy_spy(column):
        allocated_bytes.append(pa.total_allocated_bytes())
        return to_numpy(column)

    batches = [
        make_edge_batch("a", "a", -1, 0),
        make_edge_batch("c", "c", 5, 5, 2_000),
        make_edge_batch("b", "a", 0, 0),
    ]
    allocated_bytes = [pa.total_allocated_bytes()]
    monkeypatch.setattr(interactions, "to_numpy", to_numpy_spy)

    (pruned_nodes,) = interactions._prune_partition(iter(batches))

    assert sorted(node[:2] for node in pruned_nodes["node"].to_pylist()) == [
        "ia",
        "ua",
        "ub",
    ]
    assert max(allocated_bytes) - allocated_bytes[0] < batches[1].nbytes / 4


@pytest.fixture
def split_bytes(monkeypatch):
    """Record the size in bytes of each text array passed to ``pc.split_pattern``."""
    sizes, original_split = [], pc.split_pattern

    def split_pattern_spy(texts, separator):
        sizes.append(texts.nbytes)
        return original_split(texts, separator)

    monkeypatch.setattr(pc, "split_pattern", split_pattern_spy)
    return sizes


def test_word_rules_are_applied_in_small_chunks(split_bytes):
    rules = pa.record_batch({"word": ["the", "plots"], "replacement": ["", "plot"]})
    texts = pa.array(["the plots " * 2_000 + "end", None, "the"] * 300)

    rewritten = lexicon._rewrite_batch(texts, rules)

    assert rewritten.to_pylist() == ["plot " * 2_000 + "end", "", ""] * 300
    assert max(split_bytes) < texts.nbytes / 5


def test_tfidf_uses_small_chunks_and_matches_unchunked_result(split_bytes):
    texts = random_texts(3_000)
    terms = pa.array(WORDS)
    idf = np.linspace(1, 5, len(WORDS))

    vectors = tfidf._vectorize_batch(texts, terms, idf)

    assert max(split_bytes) < 300_000
    assert vectors == tfidf._compute_tfidf(texts, terms, idf).to_arrow()
