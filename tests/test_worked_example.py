"""Tests against six synthetic reviews with hand-calculated expected results."""

from math import log, sqrt

import pytest

from shelfwise.operators import interactions
from shelfwise.queries import lists, profile, recommender, reviews, text
from shelfwise.sources.schemas import INPUT_TABLES
from tests.support import assert_rows_equal

REVIEWS = [
    (1, "A", "ann", "5", "the red cats", "Headline", "1"),
    (2, "A", "bob", "4", "blue sky", None, "2"),
    (3, "A", "cy", "3", "the the", "Headline", None),
    (4, "B", "ann", "5", "red red dog", "Headline", "4"),
    (5, "C", "bob", "1", "dog &amp; red", "Headline", "5"),
    (6, "C", None, "2", "no reader", "Headline", "6"),
]
RECOMMENDATIONS = [
    ("ann", 1, "A"),
    ("ann", 4, "A"),
    ("cy", 2, "A"),
    ("cy", 3, "Z"),
    ("cy", 11, "B"),
]
TABLES = {
    "book_reviews": REVIEWS,
    "stop_words": [("the",)],
    "lemma_forms": [("cats", "cat")],
    "book_catalog": [
        ("A", None, None, "['Pets']", 1.0),
        ("C", None, None, "['Pets', 'Sad']", 1.0),
    ],
    "published_lists": RECOMMENDATIONS,
}


def write_tables(spark, data_dir, tables):
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, INPUT_TABLES[name]).coalesce(1)
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("example"), TABLES)


def test_item_popularity_uses_bayesian_average(spark, folder):
    # The prior mean is 10/3, the average of the item mean ratings (4, 5, 1).
    # The prior weight is 2, the 75th percentile of the review counts (1, 1, 3).
    score_a = (12 + 20 / 3) / 5
    score_b = (5 + 20 / 3) / 3
    score_c = (1 + 20 / 3) / 3

    scores_df = recommender.item_popularity(spark, folder)

    assert_rows_equal(
        scores_df[
            "item_id", "popularity_score_raw", "popularity_score", "popularity_rank"
        ],
        [
            ("B", score_b, 1.0, 1),
            ("A", score_a, (score_a - score_c) / (score_b - score_c), 2),
            ("C", score_c, 0.0, 3),
        ],
    )


def test_top_books_by_category(spark, folder):
    top_books_df = reviews.top_books_by_category(spark, folder)

    assert_rows_equal(
        top_books_df["category", "category_rank", "item_id"],
        [("Pets", 1, "A"), ("Pets", 2, "C"), ("Sad", 1, "C")],
    )


def test_item_documents_and_tfidf_weights(spark, folder):
    # Only 'red' and 'dog' appear in at least two documents. 'red' is in all three, so its IDF is 1.
    dog_idf = log(4 / 3) + 1
    norm_b = sqrt(4 + dog_idf**2)
    norm_c = sqrt(1 + dog_idf**2)

    assert_rows_equal(
        recommender.item_documents(spark, folder),
        [("A", 3, "red cat blue sky"), ("B", 1, "red red dog"), ("C", 1, "dog red")],
    )
    assert_rows_equal(
        recommender.item_content_vectors(spark, folder)["item_id", "term", "weight"],
        [
            ("A", "red", 1.0),
            ("B", "red", 2 / norm_b),
            ("B", "dog", dog_idf / norm_b),
            ("C", "red", 1 / norm_c),
            ("C", "dog", dog_idf / norm_c),
        ],
    )


def test_missing_values(spark, folder):
    incomplete_columns = [
        ("review_time", 1, 1, 1),
        ("summary", 1, 0, 2),
        ("user_id", 1, 0, 3),
    ]
    complete_columns = [
        ("item_id", 0, 0, 4),
        ("rating", 0, 0, 5),
        ("review_text", 0, 0, 6),
    ]

    assert_rows_equal(
        profile.missing_values(spark, folder), incomplete_columns + complete_columns
    )


def test_only_text_with_html_entity_differs_between_modes(spark, folder):
    assert_rows_equal(
        text.mode_text_differences(spark, folder), [(5, "dog red", "dog amp red")]
    )


def test_book_exposure(spark, folder):
    assert_rows_equal(
        lists.book_exposure(spark, folder),
        [
            ("A", 3, 2, 2, 1.5, 1, 2 / 3),
            ("B", 1, 1, 0, None, 0, 0.0),
            ("C", 1, 3, 0, None, 0, 0.0),
            ("Z", 0, None, 1, 3.0, 0, 1 / 3),
        ],
    )


def test_tfidf_profile_comparison(spark, tmp_path):
    # Each label has one distinct text. The training split retains 6 of 10, 3 of 5 and 2 of 4 rows.
    rated_texts = [("5", "aa bb")] * 10 + [("3", "cc dd")] * 5 + [("1", "ee ff")] * 4
    rows = [(n, "A", "ann", *review, "", "") for n, review in enumerate(rated_texts)]
    data_dir = write_tables(spark, tmp_path, TABLES | {"book_reviews": rows})

    comparison_df = text.tfidf_profile_comparison(spark, data_dir)

    assert_rows_equal(
        comparison_df["profile_name", "vocabulary_size", "nonzero_weights"],
        [("primary", 9, 33), ("fallback_1", 4, 18), ("fallback_2", 2, 12)],
    )


def test_liked_items_and_cold_start_ids(spark):
    rows = [
        ("ann", "A", 5.0, "train"),
        ("ann", "b", 4.0, "test"),
        ("ann", "A", 5.0, "test"),
    ]
    rows += [
        ("ann", "b", 5.0, "test"),
        ("Bob", "A", 4.5, "test"),
        ("cy", "A", 3.9, "test"),
    ]
    split_df = spark.createDataFrame(
        rows, ["user_id", "item_id", "rating", "data_split"]
    )

    liked_df = interactions.liked_items(split_df.filter("data_split = 'test'"))

    assert_rows_equal(
        interactions.liked_item_lists(liked_df),
        [("Bob", 1, ["A"], 1), ("ann", 2, ["A", "b"], 2)],
    )
    assert_rows_equal(
        interactions.cold_start_ids(split_df),
        [
            ("user", "ann", 1, 3, False),
            ("user", "Bob", 0, 1, True),
            ("user", "cy", 0, 1, True),
            ("item", "A", 1, 3, False),
            ("item", "b", 0, 2, True),
        ],
    )
