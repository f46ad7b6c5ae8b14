import random
from collections import Counter

import pytest

from shelfwise.cluster import materialize
from shelfwise.operators import catalog, interactions, popularity
from shelfwise.sources.schemas import BOOK_CATALOG
from tests.support import (
    INTERACTIONS_SCHEMA,
    assert_rows_equal,
    force_multi_partition_shuffles,
)


def create_interactions_df(spark, entries):
    rows = [
        (n, user, item, float(rating), 2)
        for n, (user, item, rating) in enumerate(entries)
    ]
    return spark.createDataFrame(rows, INTERACTIONS_SCHEMA)


def compute_expected_k_core(pairs, min_user, min_item):
    rows = dict(enumerate(pairs))
    while True:
        user_counts, item_counts = (
            Counter(pair[index] for pair in rows.values()) for index in (0, 1)
        )
        below_threshold = [
            n
            for n, (u, i) in rows.items()
            if user_counts[u] < min_user or item_counts[i] < min_item
        ]
        if not below_threshold:
            return rows
        rows = {n: pair for n, pair in rows.items() if n not in below_threshold}


def assert_k_core_matches_reference(spark, pairs, min_user=3, min_item=3):
    reviews_df = create_interactions_df(spark, [(*pair, 5) for pair in pairs])
    k_core_df = interactions.filter_k_core(reviews_df, min_user, min_item)
    expected = [
        (n, *pair)
        for n, pair in compute_expected_k_core(pairs, min_user, min_item).items()
    ]
    assert_rows_equal(k_core_df.select("row_no", "user_id", "item_id"), expected)
    return len(expected)


def generate_random_pairs():
    rng = random.Random(8)
    return [
        (str(rng.randrange(150)), str(int(150 * rng.random() ** 2))) for _ in range(650)
    ]


def test_k_core_prunes_long_chain_and_keeps_repeated_pairs(spark):
    chain = [(f"u{n}", f"b{n + offset}") for n in range(400) for offset in (0, 0, 1)]
    assert assert_k_core_matches_reference(spark, chain + [("loyal", "only")] * 3) == 3
    assert assert_k_core_matches_reference(spark, chain) == 0


def test_k_core_prunes_popular_item_when_all_its_users_are_pruned(spark):
    pairs = [(f"once{n}", "fad") for n in range(100)] + [
        ("u", "fad"),
        ("u", "b"),
        ("u", "b"),
    ]
    assert assert_k_core_matches_reference(spark, pairs + [("v", "b")] * 3) == 3


@pytest.mark.parametrize(("min_user", "min_item"), [(3, 3), (2, 5)])
def test_k_core_matches_iterative_pruning(spark, min_user, min_item):
    assert (
        0
        < assert_k_core_matches_reference(
            spark, generate_random_pairs(), min_user, min_item
        )
        < 650
    )


def test_k_core_matches_reference_across_partitions_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(interactions, "_LINKS_PER_TASK", (10, 200))
    monkeypatch.setattr(interactions, "_MAX_BROADCAST_BYTES", 0)
    with force_multi_partition_shuffles(spark):
        assert_k_core_matches_reference(spark, generate_random_pairs())


@pytest.mark.parametrize("length", [4, 12])
def test_k_core_rewrites_table_once_for_chain_spanning_partitions(
    spark, monkeypatch, length
):
    core_pairs = [(f"reader{n}", f"book{m}") for n in range(20) for m in range(20)]
    chain = [(f"u{n}", f"b{n + offset}") for n in range(length) for offset in (0, 0, 1)]
    materialized_columns = []

    def materialize_spy(df):
        materialized_columns.append(df.columns)
        return materialize(df)

    monkeypatch.setattr(interactions, "_LINKS_PER_TASK", (2, 10))
    monkeypatch.setattr(interactions, "materialize", materialize_spy)

    assert assert_k_core_matches_reference(spark, core_pairs + chain) == len(core_pairs)
    assert materialized_columns.count(list(interactions.INTERACTION_COLUMNS)) == 2


def test_rating_matrix_sums_duplicate_pairs(spark):
    reviews_df = create_interactions_df(
        spark, [("b", "x", 5), ("b", "x", 4), ("B", "y", 1)]
    )
    matrix_df = interactions.rating_matrix(reviews_df)
    assert_rows_equal(matrix_df, [("b", "x", 1, 0, 9.0), ("B", "y", 0, 1, 1.0)])


def test_equally_rated_items_score_zero_and_rank_by_count_then_id(spark):
    entries = [("u", item, 4.1) for item in "c" * 7 + "b" * 3 + "a" * 3 + "d"]

    ranked_df = popularity.rank_items(create_interactions_df(spark, entries))

    expected = [("c", 0, 1), ("a", 0, 2), ("b", 0, 3), ("d", 0, 4)]
    assert_rows_equal(
        ranked_df.select("item_id", "popularity_score", "popularity_rank"), expected
    )
    assert popularity.rank_items(create_interactions_df(spark, [])).isEmpty()


def test_duplicate_catalog_rows_do_not_cause_join_fan_out(spark):
    books = [
        (" a ", None, "nan", None, float("nan")),
        ("a", None, None, "no author", 2.0),
        ("a", None, "Zed", "kept", 2.0),
        ("a", None, "Abe", "fewer", 1.0),
        ("B", None, "other case", None, 1.0),
        (None, None, "no title", None, 9.0),
    ]
    reviews_df = create_interactions_df(
        spark, [("u", "a", 5), ("v", "a", 5), ("u", "b", 5)]
    )

    enriched_df = catalog.with_book_details(
        reviews_df,
        catalog.normalize_catalog(spark.createDataFrame(books, BOOK_CATALOG)),
    )

    expected = [(0, True, "kept"), (1, True, "kept"), (2, False, None)]
    assert_rows_equal(
        enriched_df.select("row_no", "in_catalog", "categories"), expected
    )
