"""Queries that evaluate externally trained classifiers from their raw scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.models.sentiment import BASELINES
from shelfwise.operators import classification
from shelfwise.sources.tables import read_table

_EVALUATION_KEYS = ("evaluation_id", "model_name", "data_split")


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification.get_labeled_predictions(
        read_table(spark, data_dir, "classifier_scores")
    )


def _compute_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = _load_predictions(spark, data_dir).drop("confidence").distinct()
    return classification.confusion_counts(labels, _EVALUATION_KEYS)


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw class scores to a sentiment label, confidence and class probabilities."""
    scores = classification.filter_valid_scores(
        read_table(spark, data_dir, "classifier_scores")
    )
    return classification.with_probabilities(
        scores.select("score_id", "class_scores")
    ).distinct()


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each evaluated model and split."""
    return classification.confusion_matrix(_compute_confusion_counts(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 per evaluated model and split."""
    return classification.classification_metrics(
        _compute_confusion_counts(spark, data_dir)
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with macro and weighted averages."""
    return classification.classification_report(
        _compute_confusion_counts(spark, data_dir)
    )


def best_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each evaluation's best baseline by validation F1, with its test metrics."""
    metrics = classification_metrics(spark, data_dir)
    return classification.select_best_models(metrics, ["evaluation_id"], BASELINES)


def sentiment_error_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's three most confident test errors per (true, predicted) label pair."""
    predictions = _load_predictions(spark, data_dir)
    return classification.top_misclassifications(
        predictions, ["evaluation_id", "model_name"]
    )
