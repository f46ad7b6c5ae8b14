from shelfwise.operators import classification
from shelfwise.sources.schemas import CLASSIFIER_SCORES
from tests.support import assert_rows_equal


def test_probabilities_require_exactly_three_finite_scores(spark):
    scores = [
        [800.0, 800.0, -5000.0],
        [-5000.0, -5000.0, -5000.0],
        [0.0, 1.0, 1.0],
        [1.0, None, 2.0],
        [1.0, float("nan"), 2.0],
        [1.0, float("-inf"), 2.0],
        [1.0, 2.0],
        [1.0, 2.0, 3.0, 4.0],
        [],
        None,
    ]
    scores_df = spark.createDataFrame(
        list(enumerate(scores)), "id int, class_scores array<double>"
    )

    assert_rows_equal(
        classification.with_probabilities(
            classification.filter_valid_scores(scores_df)
        ),
        [
            (0, "Negative", 0.5, 0.5, 0.5, 0.0),
            (1, "Negative", 0.3333, 0.3333, 0.3333, 0.3333),
            (2, "Neutral", 0.4223, 0.1554, 0.4223, 0.4223),
        ],
    )


def test_classes_with_no_support_or_no_predictions_score_zero(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (2, 0)]
    predictions = spark.createDataFrame(pairs, "true_label int, predicted_label int")
    confusion = classification.confusion_counts(predictions, [])

    assert classification.confusion_matrix(confusion).count() == 9
    assert_rows_equal(
        classification.classification_metrics(confusion), [(4, 0.5, 0.5, 0.5, 0.5)]
    )
    assert_rows_equal(
        classification.classification_report(confusion),
        [
            ("Negative", 2 / 3, 2 / 3, 2 / 3, 3),
            ("Neutral", 0, 0, 0, 0),
            ("Positive", 0, 0, 0, 1),
            ("macro avg", 2 / 9, 2 / 9, 2 / 9, 4),
            ("weighted avg", 0.5, 0.5, 0.5, 4),
        ],
    )


def test_best_model_is_selected_on_validation_split_only(spark):
    rows = [
        (1, "second", "validation", 0.7 + 1e-12, 0.1),
        (1, "second", "test", 0.99, 0.99),
        (1, "first", "validation", 0.7, 0.1),
        (1, "outsider", "validation", 0.9, 0.9),
        (2, "second", "validation", 0.6, 0.1),
        (2, "second", "test", 0.5, 0.4),
        (2, "first", "test", 0.9, 0.9),
        (3, "first", "test", 0.9, 0.9),
    ]
    columns = ["id", "model_name", "data_split", "f1_weighted", "accuracy"]
    metrics = spark.createDataFrame(rows, columns)

    best_models = classification.select_best_models(
        metrics, ["id"], ["first", "second"]
    )

    assert_rows_equal(
        best_models, [(1, "first", 0.7, 0, 0), (2, "second", 0.6, 0.5, 0.4)]
    )


def test_duplicate_misclassifications_are_ranked_once(spark):
    def make_row(score_id, split, true_label, margin):
        return (score_id, 1, "model", split, true_label, [0.0, 0.0, margin])

    rows = [make_row(4, "test", 0, 50.0)] * 3 + [
        make_row(3, "test", 0, 60.0),
        make_row(2, "test", 0, 1.0),
        make_row(1, "test", 0, 0.5),
        make_row(5, "validation", 0, 70.0),
        make_row(6, "test", 2, 70.0),
        make_row(7, "test", -1, 70.0),
    ]
    predictions = classification.get_labeled_predictions(
        spark.createDataFrame(rows, CLASSIFIER_SCORES)
    )

    misclassified = classification.top_misclassifications(predictions, ["model_name"])

    assert_rows_equal(
        misclassified.select("score_id", "error_rank"), [(3, 1), (4, 2), (2, 3)]
    )
