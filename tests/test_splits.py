import hashlib
from collections import Counter

import pytest

from shelfwise.operators import splits
from shelfwise.settings import SplitSettings
from tests.support import assert_rows_equal

LABELLED_SCHEMA = "row_no long, sentiment_label int"


def hash_row_no(row_no, seed=42):
    return hashlib.md5(f"{seed}:{row_no}".encode()).hexdigest()


def compute_expected_splits(rows, test_percent, validation_percent, seed):
    for label in range(3):
        sorted_row_nos = sorted(
            (n for n, row_label in rows if row_label == label),
            key=lambda n: hash_row_no(n, seed),
        )
        test_count = -(-len(sorted_row_nos) * test_percent // 100)
        validation_count = -(
            -(len(sorted_row_nos) - test_count)
            * validation_percent
            // (100 - test_percent)
        )
        split_names = (
            ["test"] * test_count
            + ["validation"] * validation_count
            + ["train"] * len(sorted_row_nos)
        )
        yield from (
            (n, label, split_name) for n, split_name in zip(sorted_row_nos, split_names)
        )


@pytest.mark.parametrize(
    ("sizes", "test_percent", "validation_percent", "seed"),
    [
        ((1, 2, 3), 15, 15, 42),
        ((20, 0, 30_000), 15, 15, 42),
        ((100, 7, 0), 0, 30, 1),
        ((100, 7, 0), 0, 0, 1),
    ],
)
def test_stratified_split_matches_per_label_hash_sort(
    spark, sizes, test_percent, validation_percent, seed
):
    labels = [label for label, size in enumerate(sizes) for _ in range(size)]
    rows = [(3 * n - 10, label) for n, label in enumerate(labels)]
    reviews_df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    settings = SplitSettings(test_percent / 100, validation_percent / 100, seed)
    expected = list(
        compute_expected_splits(rows, test_percent, validation_percent, seed)
    )

    assert_rows_equal(splits.stratified_split(reviews_df, settings), expected)
    expected_counts = Counter((split_name, label) for _, label, split_name in expected)
    balance_df = splits.class_balance(reviews_df, settings)
    assert_rows_equal(
        balance_df[balance_df.columns[:3]],
        [(*key, count) for key, count in expected_counts.items()],
    )


def test_stratified_split_handles_empty_input(spark):
    assert splits.stratified_split(spark.createDataFrame([], LABELLED_SCHEMA)).isEmpty()


def test_random_split_depends_only_on_row_number(spark):
    split_df = splits.random_split(spark.range(-50, 2_000).toDF("row_no"))
    expected = [
        (n, "test" if hash_row_no(n) < "33333333" else "train")
        for n in range(-50, 2_000)
    ]

    assert_rows_equal(split_df, expected)
