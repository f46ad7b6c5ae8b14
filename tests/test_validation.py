import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import validation
from shelfwise.settings import CleaningSettings, Settings, SplitSettings, with_overrides
from tests.support import RAW_REVIEWS_SCHEMA, assert_rows_equal, to_sorted_rows


def review(row_no, item="Book", user="Reader", rating="4", text="Fine book"):
    return (row_no, item, user, rating, text, None, None)


def test_accepts_only_finite_decimal_ratings(spark):
    valid_ratings = {
        "1": (1.0, 0),
        " 2.0 ": (2.0, 0),
        "2.5": (2.5, 2),
        "3.": (3.0, 1),
        "+.5e1": (5.0, 2),
        "-7": (-7.0, 0),
    }
    invalid_ratings = [
        "NaN",
        "Infinity",
        "4,0",
        "4f",
        "4d",
        "0x1p2",
        "1e39",
        "4\n",
        "\t4",
        "٤",
        ".",
        "",
    ]
    rows = [
        review(n, rating=rating)
        for n, rating in enumerate([*valid_ratings, *invalid_ratings, None])
    ]

    valid_df = validation.validate_reviews(
        spark.createDataFrame(rows, RAW_REVIEWS_SCHEMA)
    )

    assert_rows_equal(
        valid_df.select("rating", "sentiment_label"), valid_ratings.values()
    )


def test_trims_only_spaces_and_measures_text_length_in_code_points(spark):
    rows = [
        review(1, item="  A b ", user="\tu ", text="     "),
        review(2, text="😀😀😀😀"),
        review(3, text="😀😀😀😀😀"),
    ]
    assert_rows_equal(
        validation.validate_reviews(spark.createDataFrame(rows, RAW_REVIEWS_SCHEMA)),
        [
            (1, "A b", "\tu", 4.0, "     ", "", None, 2, "Positive"),
            (3, "Book", "Reader", 4.0, "😀😀😀😀😀", "", None, 2, "Positive"),
        ],
    )


def test_reject_report_counts_first_failed_check_per_review(spark):
    rows = [
        review(1, item=" ", user=None),
        review(2, item=None),
        review(3, user="", rating="x"),
        review(4, rating="five", text=None),
        review(5, text=None),
        review(6, text=""),
        review(7),
    ]
    assert dict(
        validation.build_reject_report(
            spark.createDataFrame(rows, RAW_REVIEWS_SCHEMA)
        ).collect()
    ) == {
        "missing_item": 2,
        "missing_user": 1,
        "missing_rating": 0,
        "bad_rating": 1,
        "missing_text": 1,
        "short_text": 1,
        "valid": 1,
    }


def test_sampling_is_uniform_and_independent_of_partitioning(spark):
    reviews_df = spark.range(60_000).select(F.col("id").alias("row_no"))
    sampled_ids = [
        row_no
        for (row_no,) in to_sorted_rows(validation.sample_reviews(reviews_df, 0.1))
    ]

    for bucket_counts in (
        Counter(n // 20_000 for n in sampled_ids),
        Counter(n % 3 for n in sampled_ids),
    ):
        assert all(
            abs(bucket_counts[n] - 2_000) < 4 * math.sqrt(20_000 * 0.1 * 0.9)
            for n in range(3)
        )
    assert_rows_equal(
        validation.sample_reviews(reviews_df.repartition(5), 0.1), zip(sampled_ids)
    )
    assert to_sorted_rows(validation.sample_reviews(reviews_df, 0.1, seed=7)) != list(
        zip(sampled_ids)
    )
    assert all(
        validation.sample_reviews(reviews_df, fraction) is reviews_df
        for fraction in (0, -1, 1, 1.5)
    )


@pytest.mark.parametrize(
    ("max_rows", "kept"), [(2, [-5, 3]), (9, [-5, 3, 2**40]), (0, [-5, 3, 2**40])]
)
def test_max_rows_limits_valid_reviews_in_file_order(spark, max_rows, kept):
    rows = [review(2**40), review(1, rating="x"), review(3), review(-5)]
    settings = CleaningSettings(max_rows=max_rows)

    selected_df = validation.select_reviews(
        spark.createDataFrame(rows, RAW_REVIEWS_SCHEMA), settings
    )

    assert_rows_equal(selected_df.select("row_no"), zip(kept))


def test_settings_apply_nested_overrides_and_reject_invalid_config():
    settings = with_overrides(
        Settings(), {"recommender": {"cutoffs": [3]}, "experiment_id": 7}
    )

    assert (settings.recommender.cutoffs, settings.experiment_id) == ((3,), 7)
    assert settings.recommender.pool_size == 1_000
    with pytest.raises(ValueError, match="pool"):
        with_overrides(Settings(), {"recommender": {"pool": 5}})
    with pytest.raises(ValueError, match="room for a train set"):
        SplitSettings(0.5, 0.5)
