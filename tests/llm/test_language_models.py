import math
from collections import Counter, defaultdict

import pytest

from shelfwise.llm.partial_matching import PartialMatchModel
from shelfwise.llm.word_model import UnigramModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    generate_text,
)
from tests.support import assert_rows_equal

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS[:7],
    *(generate_text(seed, 80, vocabulary=400) for seed in range(20)),
]
SCORING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *TRAINING_TEXTS[-3:],
    generate_text(77, 3_000, vocabulary=3_000),
    "x" * 70,
]


class ReferencePPMModel:
    """Pure-Python PPM model (escape method D with exclusion) that scores one symbol at a time."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.symbols(text):
                for start in range(order + 1):
                    self.counts[context[start:]][symbol] += 1

    def symbols(self, text):
        data = (
            "\n" * self.order + " ".join(split_lowercase_words(text)) + "\n"
        ).encode()
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.counts.get(context[start:]):
                weights = {
                    s: 2 * count - 1 for s, count in counts.items() if s not in excluded
                }
                total = sum(weights.values()) + len(counts)
                if symbol in weights:
                    return escape_prob * weights[symbol] / total
                escape_prob *= len(counts) / total
                excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return sum(math.log10(self.probability(*pair)) for pair in self.symbols(text))


def test_reference_model_probabilities_sum_to_one():
    reference = ReferencePPMModel(TRAINING_TEXTS, 3)

    for context in (b"\n\n\n", b"e a", b"zza", b"zzz"):
        assert sum(
            reference.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, max_broadcast", [(5, 10**6), (6, 50), (0, 0)])
def test_ppm_scores_match_reference_model(spark, order, max_broadcast):
    model = PartialMatchModel.fit(documents(spark, TRAINING_TEXTS), order)

    scores = model.score(documents(spark, SCORING_TEXTS), max_broadcast)

    reference = ReferencePPMModel(TRAINING_TEXTS, order)
    expected = [
        (i, len(reference.symbols(t)), reference.score(t))
        for i, t in enumerate(SCORING_TEXTS)
    ]
    assert_rows_equal(scores.select("doc_id", "n_symbols", "score"), expected)


def test_untrained_ppm_model_scores_eight_bits_per_symbol(spark):
    scores = PartialMatchModel.fit(documents(spark, [])).score(
        documents(spark, [None, "abc"])
    )

    assert_rows_equal(
        scores.select("n_symbols", "bits_per_symbol"), [(1, 8.0), (4, 8.0)]
    )


@pytest.mark.parametrize("max_broadcast", [10**6, 20])
def test_unigram_scores_use_laplace_smoothing(spark, max_broadcast):
    model = UnigramModel.fit(documents(spark, TRAINING_TEXTS))

    scores = model.score(documents(spark, SCORING_TEXTS), max_broadcast)

    counts = Counter(
        token
        for text in TRAINING_TEXTS
        for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = []
    for doc_id, text in enumerate(SCORING_TEXTS):
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        score = sum(math.log10((count + 1) / smoothed_total) for count in token_counts)
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), score)
        )
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert_rows_equal(scores.select("doc_id", "n_tokens", "n_known", "score"), expected)
