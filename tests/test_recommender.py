import math
import random

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.functions.vectors import SPARSE_VECTOR
from shelfwise.queries import recommender as queries
from shelfwise.queries import recommender_sql as sql
from shelfwise.queries.reviews_sql import item_popularity_sql
from tests.support import assert_rows_equal, to_sorted_rows, run_sql

BOOKS = [f"b{rank:02}" for rank in range(1, 41)]
POOL_SIZE = 4
HISTORIES = {
    "new": [],
    "light": [BOOKS[0], BOOKS[0], BOOKS[2], BOOKS[30]],
    "fills page one": BOOKS[:4],
    "spills over": BOOKS[:5],
    "skips pages": BOOKS[:24],
    "scattered": [book for rank, book in enumerate(BOOKS) if rank % 9 != 3],
    "nearly all": BOOKS[:10] + BOOKS[11:],
    "all": BOOKS,
}
CANDIDATE_POOLS = {
    user: [book for book in BOOKS if book not in seen][:POOL_SIZE]
    for user, seen in HISTORIES.items()
}


@pytest.fixture(scope="module")
def history(spark):
    pairs = [(user, book) for user, seen in HISTORIES.items() for book in seen]
    return spark.createDataFrame(
        [*pairs, ("not asked for", BOOKS[0])], ["user_id", "item_id"]
    )


@pytest.fixture(scope="module")
def dense_vectors():
    rng = np.random.default_rng(10)
    weights = rng.random((len(BOOKS), 12)) * (rng.random((len(BOOKS), 12)) < 0.25)
    weights[2] = 0
    return dict(
        zip(BOOKS, weights / np.linalg.norm(weights, axis=1, keepdims=True).clip(1e-9))
    )


@pytest.fixture(scope="module")
def vectors(spark, dense_vectors):
    rows = [
        (book, (np.flatnonzero(dense).tolist(), dense[dense > 0].tolist()))
        for book, dense in dense_vectors.items()
    ]
    return spark.createDataFrame(rows, f"item_id string, vector {SPARSE_VECTOR}")


def compute_mean_similarity(dense_vectors, user, book):
    seen = set(HISTORIES.get(user, []))
    if not seen or book not in dense_vectors:
        return 0.0
    return float(
        np.mean([dense_vectors[seen_book] @ dense_vectors[book] for seen_book in seen])
    )


def get_top_two_recommendations(score_fn):
    for user, candidates in CANDIDATE_POOLS.items():
        ranked = sorted(candidates, key=lambda book: -round(score_fn(user, book)[0], 9))
        for rank, book in enumerate(ranked[:2], start=1):
            yield user, rank, book, *score_fn(user, book)


def test_hybrid_recommendations_match_brute_force_scoring(spark, odd_tables):
    interactions_pdf = (
        run_sql(odd_tables, sql.INTERACTION_SPLIT).to_pandas().astype({"rating": float})
    )
    train_pdf = interactions_pdf[interactions_pdf.data_split == "train"]
    popularity_pdf = run_sql(
        odd_tables, item_popularity_sql(sql.TRAIN_INTERACTIONS)
    ).to_pandas()
    popularity = (
        popularity_pdf.sort_values("popularity_rank")
        .set_index("item_id")
        .popularity_score
    )
    sentiment = (
        train_pdf.groupby("item_id").sentiment_label.mean()[popularity.index] / 2
    )
    matrix = train_pdf.pivot_table("rating", "user_id", "item_id", "sum", fill_value=0)
    matrix = matrix[popularity.index]
    vt = np.linalg.svd(matrix).Vh[:20]
    predicted_ratings = (matrix * 0 + matrix.to_numpy() @ vt.T @ vt).reindex(
        interactions_pdf.user_id.unique()
    )
    collaborative = (
        predicted_ratings.fillna(train_pdf.rating.mean()).clip(1, 5) - 1
    ) / 4
    hybrid_scores = 0.5 * collaborative + 0.3 * sentiment + 0.2 * popularity
    all_pairs_sql = f"""
    SELECT user_id, unnest((SELECT list(DISTINCT item_id) FROM ({sql.TRAIN_INTERACTIONS}))) item_id
    FROM (SELECT DISTINCT user_id FROM ({sql.INTERACTION_CORE}))
    """
    content_score_table = run_sql(
        odd_tables, sql.with_content_scores(all_pairs_sql, sql.TRAIN_INTERACTIONS)
    )
    content_scores = {
        (user, book): score for user, book, score in to_sorted_rows(content_score_table)
    }
    expected = []
    for user, scores in hybrid_scores.iterrows():
        top_scores = (
            scores.drop(train_pdf.item_id[train_pdf.user_id == user])
            .round(9)
            .nlargest(10)
        )
        for rank, (book, score) in enumerate(top_scores.items(), start=1):
            component_scores = (
                collaborative.at[user, book],
                sentiment[book],
                popularity[book],
            )
            expected.append(
                (user, rank, book, score, *component_scores, content_scores[user, book])
            )

    assert len(expected) > 1_000
    assert_rows_equal(queries.hybrid_recommendations(spark, odd_tables), expected, 1e-6)
