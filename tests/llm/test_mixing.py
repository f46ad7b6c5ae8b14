import random
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import mixing
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words
from tests.support import assert_rows_equal, force_multi_partition_shuffles

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(1)
    probabilities = rng.uniform(0.05, 0.95, 40)
    constraints = np.column_stack([np.ones(40), [*rng.integers(0, 900, 30), *[7] * 10]])

    samples = np.array(
        [mixing.run_flight_phase(probabilities, constraints, rng) for _ in range(600)]
    )

    assert np.allclose(samples @ constraints, probabilities @ constraints)
    assert np.count_nonzero(samples % 1, axis=1).max() <= 2
    assert abs(samples.mean(axis=0) - probabilities).max() < 0.08


def test_landing_phase_minimizes_word_count_error():
    constraints = np.array([[1.0, 100], [1, 60], [1, 5]])

    assert mixing.run_landing_phase(
        np.array([0.3, 0.4, 1.0]), constraints
    ).tolist() == [0, 1, 1]


@pytest.mark.parametrize(
    "largest, bound", [(900, 30), (6_789, 1_000)], ids=["usual", "giant"]
)
def test_small_source_is_resampled_to_reduce_word_count_error(largest, bound):
    # In the "giant" case one document exceeds the whole target, so only the best attempt can be expected.
    rng = np.random.default_rng(3)
    sizes = rng.lognormal(5.5, 1, 25).round().clip(max=largest)
    probabilities = np.full(25, 0.4)
    constraints = np.column_stack([np.ones(25), sizes])

    for _ in range(10):
        sample = mixing.draw_balanced_sample(
            probabilities, constraints, rng, accepted_miss=30
        )
        row_error, word_error = abs((sample - probabilities) @ constraints)
        assert set(sample) == {0, 1} and row_error < 2 and word_error <= bound


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = spark.createDataFrame(
        [(s,) for s in ("b", None, "é", "B", "a", "a")], "source string"
    )

    weights = mixing.assign_cyclic_weights(docs, (1, 2, 3))

    assert_rows_equal(
        weights, [("B", 1.0), ("a", 2.0), ("b", 3.0), ("é", 1.0), (None, 2.0)]
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"tiny": 10, "small": 100, None: 890, "wordless": 0, "unweighted": 0}
    rows = [(i, "w " * size, source) for i, (source, size) in enumerate(sizes.items())]
    weights = [
        ("tiny", 2.0),
        ("small", 1.0),
        (None, 1.0),
        ("wordless", 1.0),
        ("absent", 5.0),
    ]

    plan = mixing.plan_mix(
        spark.createDataFrame(rows, SOURCE_DOCUMENTS_SCHEMA),
        spark.createDataFrame(weights, WEIGHTS_SCHEMA),
    )

    assert_rows_equal(
        plan.select("doc_id", "target", "copies"),
        [(0, 30.0, 3), (1, 300.0, 3), (2, 670.0, 1), (3, 0.0, 0), (4, 0.0, 0)],
    )


@pytest.fixture(scope="module")
def sourced_rows():
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *("w " * int(rng.lognormvariate(3, 1)) for _ in range(1_500)),
    ]
    rows = [
        (i, t, rng.choice(["hot", "hot", "b", "c", None])) for i, t in enumerate(texts)
    ]
    return [*rows, *rows[20:40], (None, "no id", "b")]


@pytest.mark.parametrize("block_size", [2_048, 16])
def test_each_source_is_balanced_in_words_and_documents(
    spark, sourced_rows, block_size
):
    docs = spark.createDataFrame(sourced_rows, SOURCE_DOCUMENTS_SCHEMA)
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, (1, 2, 3)), block_size=block_size
    )

    mixed_rows = mixing.apply_mix(docs, plan).collect()
    plan_rows = plan.collect()

    assert Counter(row.doc_id for row in mixed_rows) == +Counter(
        {row.doc_id: row.rows * row.copies for row in plan_rows}
    )
    for source, target in {(row.source, row.target) for row in plan_rows}:
        sizes = [
            len(split_words(text))
            for _, text, row_source in sourced_rows
            if row_source == source
        ]
        sampled_sizes = [
            len(split_words(row.text)) for row in mixed_rows if row.source == source
        ]
        assert abs(sum(sampled_sizes) - target) <= max(sizes) / 2
        assert abs(len(sampled_sizes) - len(sizes) * target / sum(sizes)) <= 2


def test_plan_depends_on_seed_but_not_on_partitioning(spark, sourced_rows):
    def get_copy_counts(rows, seed):
        docs = spark.createDataFrame(rows, SOURCE_DOCUMENTS_SCHEMA)
        plan = mixing.plan_mix(
            docs, mixing.assign_cyclic_weights(docs, (1, 2)), seed=seed, block_size=99
        )
        return dict(plan.select("doc_id", "copies").collect())

    with force_multi_partition_shuffles(spark):
        reordered = get_copy_counts(sourced_rows[::-1], 1)

    assert (
        get_copy_counts(sourced_rows, 1)
        == reordered
        != get_copy_counts(sourced_rows, 2)
    )
