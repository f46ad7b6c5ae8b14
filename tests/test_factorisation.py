import numpy as np
import pyarrow as pa
import pytest

from shelfwise.functions.vectors import SparseRows
from shelfwise.models.row_blocks import row_blocks
from shelfwise.queries import recommender as queries
from shelfwise.queries.recommender_sql import (
    INTERACTION_SPLIT,
    RATING_MATRIX,
    TRAIN_INTERACTIONS,
)
from tests.support import assert_rows_equal, run_sql


def random_ratings(num_users, num_items, seed=9):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(1, 6, (num_users, num_items)) * (
        rng.random((num_users, num_items)) < 0.15
    )
    return matrix + np.eye(num_users, num_items)


def best_low_rank_approximation(matrix, rank):
    u, singular_values, vt = np.linalg.svd(matrix, full_matrices=False)
    return u[:, :rank] * singular_values[:rank] @ vt[:rank]


def with_outlier_cell(matrix):
    matrix[0, 0] = 1e9
    return matrix


def with_skewed_user(matrix):
    matrix[0] = 5
    return matrix


def generate_books(spark, count):
    column_exprs = (
        "concat('u', id % 50) AS user_id",
        "string(id) AS item_id",
        "1D AS rating_sum",
    )
    return spark.range(count).selectExpr(*column_exprs)


def get_shuffle_write_bytes(spark):
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_row_block_sum_merges_on_executors_and_recovers_from_block_loss(spark):
    def build_sparse_rows(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield SparseRows(len(ids), np.arange(len(ids)), ids % 3, ids * 1.0), ids

    def compute_column_sums(rows, _labels, scale):
        return rows.transposed_times(np.full((1, rows.height), scale), 3)

    with row_blocks(spark.range(0, 90, 1, 7), 7, build_sparse_rows) as blocks:
        total = blocks.sum(
            compute_column_sums, np.array(2.0), (1, 3), max_gathered_bytes=1
        )
        jsc = spark.sparkContext._jsc
        jsc.env().blockManager().master().removeRdd(max(jsc.getPersistentRDDs()), True)
        recomputed_total = blocks.sum(compute_column_sums, np.array(2.0), (1, 3))

    expected = [[2.0 * sum(range(start, 90, 3)) for start in range(3)]]
    assert total.tolist() == recomputed_total.tolist() == expected


@pytest.fixture(scope="module")
def train_matrix(odd_tables):
    train_pdf = (
        run_sql(odd_tables, TRAIN_INTERACTIONS).to_pandas().astype({"rating": float})
    )
    return (
        train_pdf.pivot_table("rating", "user_id", "item_id", "sum", fill_value=0),
        train_pdf.rating,
    )


def test_stored_model_singular_values_match_numpy(spark, odd_tables, train_matrix):
    matrix, ratings = train_matrix
    rating_stats = (ratings.min(), ratings.max(), ratings.mean())
    components = enumerate(np.linalg.svdvals(matrix)[:20], start=1)

    expected = [(*component, *matrix.shape, *rating_stats) for component in components]
    assert_rows_equal(queries.svd_model(spark, odd_tables), expected)


def test_predictions_and_error_metrics_match_dense_svd(spark, odd_tables, train_matrix):
    matrix, ratings = train_matrix
    dense_predictions = (
        (matrix * 0 + best_low_rank_approximation(matrix, 20))
        .clip(ratings.min(), ratings.max())
        .stack()
    )
    test_pdf = (
        run_sql(odd_tables, INTERACTION_SPLIT).to_pandas().query("data_split == 'test'")
    )
    expected = [
        (
            row_no,
            *pair,
            rating,
            tuple(pair) in dense_predictions,
            dense_predictions.get(tuple(pair), ratings.mean()),
        )
        for row_no, *pair, rating in test_pdf.iloc[:, :4].itertuples(index=False)
    ]
    assert_rows_equal(queries.svd_rating_predictions(spark, odd_tables), expected, 1e-5)

    y_true, y_pred = np.array([(row[3], row[5]) for row in expected if row[4]]).T
    expected_metrics = [
        (name, len(y_true), np.sqrt(np.mean(residuals**2)), np.abs(residuals).mean())
        for name, residuals in (
            ("svd", y_pred - y_true),
            ("global_mean", ratings.mean() - y_true),
        )
    ]
    assert_rows_equal(
        queries.rating_error_metrics(spark, odd_tables), expected_metrics, 1e-6
    )


def test_approx_svd_factors_capture_near_optimal_energy(spark, odd_tables):
    ratings_pdf = run_sql(odd_tables, RATING_MATRIX).to_pandas()
    matrix = ratings_pdf.pivot_table("rating_sum", "user_id", "item_id", fill_value=0)
    factors = dict(queries.approx_svd_factors(spark, odd_tables).collect())
    vectors = np.array([factors[item] for item in matrix.columns])
    energy = ((matrix.to_numpy() @ vectors) ** 2).sum(axis=0)

    assert vectors.T @ vectors == pytest.approx(np.eye(20), abs=1e-9)
    assert energy.sum() >= 0.98 * (np.linalg.svdvals(matrix)[:20] ** 2).sum()
    assert (np.diff(energy) <= 0).all()


def test_observed_rating_model_outperforms_global_mean_baseline(
    spark, odd_tables, train_matrix
):
    _, ratings = train_matrix
    predictions_pdf = (
        queries.observed_rating_model(spark, odd_tables).toArrow().to_pandas()
    )
    known_pdf = predictions_pdf[predictions_pdf.is_known]

    assert predictions_pdf.predicted_rating.between(ratings.min(), ratings.max()).all()
    assert np.allclose(
        predictions_pdf.predicted_rating[~predictions_pdf.is_known], ratings.mean()
    )
    squared_errors = (known_pdf.predicted_rating - known_pdf.rating) ** 2
    assert squared_errors.mean() < ((ratings.mean() - known_pdf.rating) ** 2).mean()
