import math
import random
from collections import Counter

import numpy as np

from shelfwise.llm.isolation_forest import IsolationForest
from shelfwise.llm.quality import (
    QualityModel,
    drop_low_quality,
    compute_rule_statistics,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import assert_rows_equal

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_text_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_rule_statistics_match_reference(spark):
    rng = random.Random(1)
    noise = [
        "".join(rng.choices("ab#é \n\t", k=rng.randrange(200))) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noise,
        "a a a a",
        "a a a",
        generate_text(1, 300_000, vocabulary=90),
    ]

    statistics = compute_rule_statistics(documents(spark, texts))

    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = [(i, *reference_text_stats(text)) for i, text in enumerate(texts)]
    assert_rows_equal(statistics.select(*columns), expected)


def test_outliers_have_highest_anomaly_scores():
    inliers = np.random.default_rng(1).triangular(-2, 0, 2, size=(500, 2))
    rows = np.vstack([inliers, [[9, -3], [-7, 7]]])

    scores = IsolationForest.fit(rows, trees=100, rows_per_tree=256, seed=1).score(rows)

    assert set(np.argsort(scores)[-2:]) == {500, 501}
    assert np.median(scores) < 0.5 < 0.7 < scores[500:].min()


def test_identical_rows_have_neutral_anomaly_scores():
    rows = np.ones((40, 3))

    assert np.allclose(IsolationForest.fit(rows, 10, 256, seed=1).score(rows), 0.5)


def test_drops_unlabelled_low_quality_documents_and_keeps_clean_ones(spark):
    # Synthetic low-quality text: all caps, symbol noise and lists.
    corruptions = [
        str.upper,
        lambda t: t.replace(" ", "### "),
        lambda t: t.replace(" ", " | "),
    ]
    texts = [
        ". ".join(generate_text(9 * n + k, 9 + n % 7).capitalize() for k in range(8))
        for n in range(900)
    ]
    corrupted_ids = set(range(0, 900, 11))
    texts = [
        corruptions[n % 3](text) if n in corrupted_ids else text
        for n, text in enumerate(texts)
    ]
    labels = spark.createDataFrame(
        [(n, int(n not in corrupted_ids)) for n in range(400)], LABELS_SCHEMA
    )
    docs = documents(spark, texts)

    retained_ids = {row.doc_id for row in drop_low_quality(docs, labels).collect()}

    statistics = compute_rule_statistics(docs)
    predictions = QualityModel.fit(statistics, labels).verdicts(statistics).collect()
    assert retained_ids == {row.doc_id for row in predictions if row.kept}
    assert not retained_ids & corrupted_ids
    assert len(retained_ids) >= 0.99 * (900 - len(corrupted_ids))


def test_only_fixed_rules_apply_when_a_label_class_is_missing(spark):
    words = [f"w{n}" for n in range(50)]
    half_repeated = words + words[:10] + ["x"] * 20
    texts = [
        " ".join(tokens)
        for tokens in (words, words[:49], half_repeated, [*half_repeated, "x"])
    ]
    labels = spark.createDataFrame(
        [(0, 1), (0, 1), (2, None), (None, 0), (2, 7)], LABELS_SCHEMA
    )
    statistics = compute_rule_statistics(documents(spark, texts))

    model = QualityModel.fit(statistics, labels)

    assert model.threshold == math.inf
    assert_rows_equal(
        model.verdicts(statistics).select("doc_id", "base_failed", "kept"),
        [(0, False, True), (1, True, False), (2, False, True), (3, True, False)],
    )
