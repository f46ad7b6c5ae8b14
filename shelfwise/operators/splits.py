"""Deterministic train, validation and test splits, keyed on row_no and independent of partitioning."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.common import explode_structs, record
from shelfwise.ordering import find_keys_at_ranks
from shelfwise.settings import SplitSettings

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")


def _seeded_row_hash(seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("row_no").cast("string")))


def _hex_prefix_to_long(hex_text: Column, digits: int) -> Column:
    return F.conv(F.left(hex_text, F.lit(digits)), 16, 10).cast("long")


def _shares(settings: SplitSettings) -> tuple[Fraction, Fraction]:
    """Return the exact test fraction of a label's rows and the validation fraction of the rest."""
    test_share = Fraction(str(settings.test_share))
    return test_share, Fraction(str(settings.validation_share)) / (1 - test_share)


def _holdout_boundaries(row_count: int, settings: SplitSettings) -> dict[str, int]:
    """Return the last rank of the test and validation sets for a label with `row_count` rows."""
    test_share, validation_share = _shares(settings)
    test_count = math.ceil(row_count * test_share)
    validation_count = math.ceil((row_count - test_count) * validation_share)
    return {TEST: test_count, VALIDATION: test_count + validation_count}


def stratified_split(
    reviews: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Add data_split, stratified by sentiment label in exactly the configured proportions.

    Within a label, reviews are assigned in order of their row_no hash. Only the two boundary
    hashes are looked up, so the reviews are neither sorted nor shuffled. The lookup scans row_no
    and sentiment_label several times, so the input should be materialized.
    """
    label = F.col("sentiment_label")
    row_hash = _seeded_row_hash(settings.seed)
    sort_key = record(shuffled=row_hash, row_no=F.col("row_no"))
    holdout_splits = [
        name for name, share in zip((TEST, VALIDATION), _shares(settings)) if share
    ]
    boundaries_by_label = find_keys_at_ranks(
        reviews,
        label,
        sort_key,
        _hex_prefix_to_long(row_hash, 15),
        lambda count: [
            _holdout_boundaries(count, settings)[name] for name in holdout_splits
        ],
    )
    # Use a separate key column so each row is hashed once rather than once per comparison.
    holdout_cases = [
        F.when(
            (label == label_value) & (F.col("_key") <= record(**boundary.asDict())),
            name,
        )
        for label_value, boundaries in boundaries_by_label.items()
        for name, boundary in zip(holdout_splits, boundaries)
    ]
    keyed = reviews.withColumn("_key", sort_key)
    return keyed.withColumn(
        "data_split", F.coalesce(*holdout_cases, F.lit(TRAIN))
    ).drop("_key")


def random_split(df: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add data_split: 'test' for about `test_share` of the rows, otherwise 'train'."""
    is_test = _hex_prefix_to_long(_seeded_row_hash(seed), 8) < int(test_share * 2**32)
    return df.withColumn("data_split", F.when(is_test, TEST).otherwise(TRAIN))


def only(df: DataFrame, *splits: str) -> DataFrame:
    """Filter to the rows in the given splits."""
    return df.filter(F.col("data_split").isin(*splits))


def class_balance(
    reviews: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Return the review count and balanced class weight for each split and label.

    Split sizes are derived from the three label counts without performing the split.
    """
    label_count = F.col("count")
    test_share, validation_share = _shares(settings)

    def ceil_multiply(count: Column, share: Fraction) -> Column:
        scaled = count.cast("decimal(20)") * share.numerator + (share.denominator - 1)
        return F.call_function("div", scaled, F.lit(share.denominator))

    sizes = {TEST: ceil_multiply(label_count, test_share)}
    sizes[VALIDATION] = ceil_multiply(label_count - sizes[TEST], validation_share)
    sizes[TRAIN] = label_count - sizes[TEST] - sizes[VALIDATION]
    size_rows = explode_structs(
        record(data_split=name, review_count=size) for name, size in sizes.items()
    )
    labels = F.collect_list(F.struct("sentiment_label", label_count)).alias("labels")
    counts = (
        reviews.groupBy("sentiment_label")
        .count()
        .agg(labels, F.sum(label_count).alias("rows_processed"))
        .select("rows_processed", F.inline("labels"))
        .select("rows_processed", "sentiment_label", size_rows)
    )

    window = Window.partitionBy("data_split")
    split_total = F.sum("review_count").over(window)
    return counts.filter(counts.review_count > 0).select(
        "data_split",
        "sentiment_label",
        "review_count",
        split_total.alias("split_rows"),
        "rows_processed",
        (split_total / (F.count("*").over(window) * counts.review_count)).alias(
            "class_weight"
        ),
    )
