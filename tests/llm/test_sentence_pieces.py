import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shelfwise.llm import arrays
from shelfwise.llm.sentence_pieces import PieceModel, SentencePieceTokenizer
from shelfwise.llm.word_cache import WordCache
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, tokenizer_path

MODEL_FILE = tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL_FILE)


@pytest.fixture(scope="module")
def model():
    return PieceModel(Path(MODEL_FILE).read_bytes())


def assert_matches_library(model, library, texts):
    ids = model.encode(pa.array(texts))

    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [
        library.decode(row) for row in ids.to_pylist()
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁aelt.\n=-"), min_size=1))
def test_encode_and_decode_match_library_on_arbitrary_text(model, library, texts):
    assert_matches_library(model, library, texts)


def test_merges_match_library_on_concatenated_pieces(model, library):
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(token_id) for token_id in range(259, library.vocab_size())
    ]

    assert_matches_library(
        model, library, ["".join(rng.choices(pieces, k=6)) for _ in range(5_000)]
    )
    assert_matches_library(model, library, pieces)


def test_merge_ties_are_broken_left_to_right(model, library):
    texts = [
        f"x{unit * repeats}y"
        for unit in (" ", "=", "a", "ab", "-")
        for repeats in range(70)
    ]

    assert_matches_library(model, library, texts)


def test_decode_matches_library_on_random_ids(model, library):
    rng = random.Random(2)
    sequences = [[1, *rng.choices([0, *range(3, 400)], k=5), 2] for _ in range(2_000)]

    assert model.decode(pa.array(sequences)).to_pylist() == library.decode(sequences)


def test_cache_eviction_does_not_change_results():
    cache = WordCache(
        lambda words: [list(word.encode()) for word in words], max_bytes=200
    )

    for seed in range(20):
        text = generate_text(seed, 12, vocabulary=30)
        ids = cache.encode(*arrays.split_words(pa.array(["", text])))
        assert ids.to_pylist() == [[], list(text.replace(" ", "").encode())]


def test_encodes_dataframe_without_truncation(spark, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000), "z" * 100_000]
    tokenizer = SentencePieceTokenizer(spark, MODEL_FILE)
    docs = documents(spark, texts)

    rows = tokenizer.round_trip(docs).orderBy("doc_id").collect()

    assert [row.ids for row in rows] == library.encode([text or "" for text in texts])
    assert [row.decoded for row in rows] == [library.decode(row.ids) for row in rows]
    assert tokenizer.decode(tokenizer.encode(docs)).orderBy("doc_id").collect() == rows


def test_null_ids_decode_to_empty_string(spark):
    encoded = spark.createDataFrame([(None,), ([],)], "ids array<int>")

    rows = SentencePieceTokenizer(spark, MODEL_FILE).decode(encoded).collect()

    assert [row.decoded for row in rows] == ["", ""]
