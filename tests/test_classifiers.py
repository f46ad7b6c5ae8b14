import random

import numpy as np
import pytest
from shelfwise.models.sentiment import (
    BASELINES,
    LINEAR_SVM,
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
    TEXT_COLUMN,
    SentimentModel,
    fit_models,
    predict_with_all,
)
from shelfwise.models.tfidf import fit_vocabulary
from shelfwise.operators import classification
from shelfwise.queries import sentiment as queries
from shelfwise.settings import FeatureProfile
from tests.support import assert_rows_equal

DOCUMENTS_SCHEMA = f"row_no long, sentiment_label int, {TEXT_COLUMN} string"


def softmax(scores):
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def collect_scores(model, documents):
    return np.array(
        [row.class_scores for row in sorted(model.score(documents).collect())]
    )


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(7)
    words_by_label = [["dull", "weak"], ["okay", "fair"], ["great", "vivid"]]
    filler_words = ["book", "plot", "x", "page", "story", *sum(words_by_label, [])]
    rows = [(0, 2, ""), (1, 0, None)]
    for row_no in range(2, 300):
        (label,) = rng.choices(range(3), [2, 1, 7])
        words = rng.choices(
            filler_words + 3 * words_by_label[label], k=rng.randrange(1, 8)
        )
        rows.append((row_no, label, " ".join(words)))
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def models(documents):
    return fit_models(documents)


@pytest.fixture(scope="module")
def problem(documents, models):
    """Return dense features with an intercept column, one-hot labels, and class-balanced sample weights."""
    vectorizer = models[NAIVE_BAYES].vectorizer
    rows = sorted(vectorizer.transform(documents, TEXT_COLUMN).collect())
    features = np.zeros((len(rows), vectorizer.size + 1))
    features[:, -1] = 1
    for row in rows:
        features[row.row_no, row.vector.indices] = row.vector["values"]
    targets = np.eye(3)[[row.sentiment_label for row in rows]]
    return features, targets, targets @ (len(rows) / 3 / targets.sum(axis=0))


def descend(features, weights, loss_gradient, curvature_bound):
    """Minimize an L2-regularized loss and return the fitted scores.

    Uses preconditioned gradient descent on dense matrices; the curvature bound keeps each step stable.
    """
    penalty = np.diag([1.0] * (features.shape[1] - 1) + [0.0])
    preconditioner = np.linalg.inv(
        curvature_bound * features.T * weights @ features + penalty
    )
    coef = np.zeros((features.shape[1], 3))
    for _ in range(3_000):
        coef -= preconditioner @ (
            features.T * weights @ loss_gradient(features @ coef) + penalty @ coef
        )
    return features @ coef


def test_vocabulary_limits_and_ties(spark):
    texts = ["all bb aa", "all bb aa zz zz", "all zz once", "all"]
    documents = spark.createDataFrame(zip(texts), ["text"])

    vocabulary = fit_vocabulary(
        documents, "text", FeatureProfile("tiny", 2, 2, 0.95, False)
    )

    idf = np.log(5 / 3) + 1
    assert_rows_equal(vocabulary, [("aa", 0, 2, 2, idf), ("zz", 1, 2, 3, idf)])


def test_naive_bayes_matches_closed_form(documents, models, problem):
    features, targets, _ = problem
    counts = targets.T @ features[:, :-1] + 1
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True))
    expected = features[:, :-1] @ log_likelihoods.T + np.log(targets.mean(axis=0))

    assert collect_scores(models[NAIVE_BAYES], documents) == pytest.approx(expected)


def test_logistic_regression_converges_to_optimum(documents, models, problem):
    features, targets, weights = problem
    expected = descend(features, weights, lambda scores: softmax(scores) - targets, 0.5)

    actual = collect_scores(models[LOGISTIC_REGRESSION], documents)

    assert softmax(actual) == pytest.approx(softmax(expected), abs=0.01)


def test_svm_converges_to_optimum(documents, models, problem):
    features, targets, weights = problem
    signs = 2 * targets - 1
    expected = descend(
        features, weights, lambda m: -2 * signs * np.maximum(0, 1 - signs * m), 2
    )

    assert collect_scores(models[LINEAR_SVM], documents) == pytest.approx(
        expected, abs=0.02
    )


def test_reloaded_and_combined_predictions_match_individual_models(
    spark, tmp_path, documents, models
):
    expected = []
    for name, model in models.items():
        scores = collect_scores(model, documents)
        model.save(spark, f"{tmp_path}/{name}")
        reloaded = SentimentModel.load(spark, f"{tmp_path}/{name}")
        assert (collect_scores(reloaded, documents) == scores).all()
        expected += [
            (row_no, name, label) for row_no, label in enumerate(scores.argmax(axis=1))
        ]

    assert_rows_equal(
        predict_with_all(models, documents).drop("sentiment_label"), expected
    )


@pytest.mark.parametrize(
    "train_rows",
    ["sentiment_label != 1", "sentiment_label = 2", "row_no < 2"],
    ids=["two labels", "one label", "no terms"],
)
def test_labels_absent_from_training_are_never_predicted(
    spark, tmp_path, documents, train_rows
):
    fitted_models = fit_models(documents.filter(train_rows))
    fitted_models[NAIVE_BAYES].save(spark, str(tmp_path))

    predictions = predict_with_all(fitted_models, documents)
    assert predictions.filter("predicted_label IN (0, 2)").count() == 300 * len(
        BASELINES
    )
    reloaded = SentimentModel.load(spark, str(tmp_path))
    probabilities = classification.with_probabilities(reloaded.score(documents))
    assert (
        probabilities.filter(
            "p_neutral = 0 AND abs(p_negative + p_positive - 1) < 2e-4"
        ).count()
        == 300
    )


@pytest.mark.parametrize("query", [queries.logreg_predictions, queries.svm_predictions])
def test_held_out_quality(spark, sample_tables, query):
    column_mapping = {"sentiment_label": "true_label", "prediction": "predicted_label"}
    test_df = (
        query(spark, sample_tables)
        .filter("data_split = 'test'")
        .withColumnsRenamed(column_mapping)
    )
    report = classification.classification_report(
        classification.confusion_counts(test_df, [])
    )
    report_rows = {row.report_line: row for row in report.collect()}

    assert report_rows["weighted avg"].f1_value >= 0.75
    assert report_rows["macro avg"].recall_value >= 0.55
