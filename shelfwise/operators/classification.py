"""Evaluation of sentiment classifiers.

Predictions are aggregated to one row per group holding a 3x3 confusion matrix; every metric table
is a projection of that row.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import scores
from shelfwise.functions.common import explode_structs, ratio_or_zero, record, total
from shelfwise.functions.ratings import LABELS, SENTIMENT_NAMES, sentiment_name
from shelfwise.operators.splits import TEST, VALIDATION, only
from shelfwise.ordering import first_per_group, top_n_per_group

METRICS = ("accuracy", "precision_weighted", "recall_weighted", "f1_weighted")
_CLASS_METRICS = ("precision", "recall", "f1")
_CONFUSION_CELLS = tuple(product(LABELS, LABELS))


def with_probabilities(raw_scores: DataFrame, decimals: int | None = 4) -> DataFrame:
    """Replace class_scores with the sentiment name, its confidence and per-class probabilities."""
    class_scores = F.col("class_scores")
    probabilities = scores.softmax(class_scores)
    if decimals is not None:
        probabilities = F.transform(probabilities, lambda p: F.round(p, decimals))
    class_probabilities = F.col("_shares")
    return raw_scores.withColumn("_shares", probabilities).select(
        *(name for name in raw_scores.columns if name != "class_scores"),
        sentiment_name(scores.argmax_label(class_scores)).alias("sentiment"),
        F.array_max(class_probabilities).alias("confidence"),
        *scores.per_label_columns(class_probabilities, "p"),
    )


def filter_valid_scores(raw_scores: DataFrame) -> DataFrame:
    """Keep rows that have one finite score per label."""
    return raw_scores.filter(scores.has_valid_scores(F.col("class_scores")))


def get_labeled_predictions(raw_scores: DataFrame) -> DataFrame:
    """Derive predicted_label and confidence for rows with valid scores and a known true_label.

    Duplicates are kept so that callers can deduplicate on just the columns they need.
    """
    class_scores = F.col("class_scores")
    labeled_df = filter_valid_scores(raw_scores).filter(
        F.col("true_label").isin(*LABELS)
    )
    confidence = F.round(F.array_max(scores.softmax(class_scores)), 4)
    prediction_exprs = {
        "predicted_label": scores.argmax_label(class_scores),
        "confidence": confidence,
    }
    return labeled_df.withColumns(prediction_exprs).drop("class_scores")


def confusion_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each group's predictions into `counts[true_label][predicted_label]`."""
    cell_index = F.col("true_label") * len(LABELS) + F.col("predicted_label")
    matrix_rows = [
        F.array(
            *(
                F.count_if(cell_index == actual * len(LABELS) + predicted)
                for predicted in LABELS
            )
        )
        for actual in LABELS
    ]
    return predictions.groupBy(*keys).agg(F.array(*matrix_rows).alias("counts"))


def _keys(confusion: DataFrame) -> list[str]:
    return [name for name in confusion.columns if name != "counts"]


def confusion_matrix(confusion: DataFrame) -> DataFrame:
    """Explode `confusion_counts` output into nine rows per group, including zero counts."""
    counts = F.col("counts")
    cells = explode_structs(
        record(
            true_label=actual,
            predicted_label=predicted,
            example_count=counts[actual][predicted],
        )
        for actual, predicted in _CONFUSION_CELLS
    )
    return confusion.select(*_keys(confusion), cells)


def _per_class_metrics(confusion: DataFrame) -> DataFrame:
    """Compute the `examples` count and an array of per-class metrics for each group."""
    counts = F.col("counts")

    def compute_metrics(row: Column, label: Column) -> Column:
        true_positives = row[label]
        support = total(row[predicted] for predicted in LABELS)
        predicted_count = total(counts[actual][label] for actual in LABELS)
        return record(
            precision=ratio_or_zero(true_positives, predicted_count),
            recall=ratio_or_zero(true_positives, support),
            f1=ratio_or_zero(2 * true_positives, predicted_count + support),
            support=support,
            correct=true_positives,
        )

    metrics_df = confusion.select(
        *_keys(confusion), F.transform(counts, compute_metrics).alias("classes")
    )
    return metrics_df.withColumn(
        "examples", _sum_over_classes("c.support").cast("long")
    )


def _sum_over_classes(sql_expr: str) -> Column:
    return F.expr(f"aggregate(classes, 0D, (so_far, c) -> so_far + {sql_expr})")


def _weighted_average(metric: str) -> Column:
    return _sum_over_classes(f"c.{metric} * c.support") / F.col("examples")


def classification_metrics(confusion: DataFrame) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 per `confusion_counts` group."""
    accuracy = _sum_over_classes("c.correct") / F.col("examples")
    return _per_class_metrics(confusion).select(
        *_keys(confusion),
        "examples",
        accuracy.alias("accuracy"),
        _weighted_average("precision").alias("precision_weighted"),
        accuracy.alias("recall_weighted"),
        _weighted_average("f1").alias("f1_weighted"),
    )


def classification_report(confusion: DataFrame) -> DataFrame:
    """Return five rows per `confusion_counts` group: each class, plus macro and weighted averages."""

    def build_row(name: str, values: list[Column], support: Column) -> Column:
        metric_exprs = {
            f"{metric}_value": value for metric, value in zip(_CLASS_METRICS, values)
        }
        return record(report_line=name, **metric_exprs, support=support)

    classes = F.col("classes")
    examples = F.col("examples")
    rows = [
        build_row(
            name,
            [classes[label][metric] for metric in _CLASS_METRICS],
            classes[label].support,
        )
        for label, name in enumerate(SENTIMENT_NAMES)
    ]
    macro_averages = [
        _sum_over_classes(f"c.{metric}") / len(LABELS) for metric in _CLASS_METRICS
    ]
    rows.append(build_row("macro avg", macro_averages, examples))
    rows.append(
        build_row(
            "weighted avg",
            [_weighted_average(metric) for metric in _CLASS_METRICS],
            examples,
        )
    )
    return _per_class_metrics(confusion).select(
        *_keys(confusion), explode_structs(rows)
    )


def select_best_models(
    metrics: DataFrame, keys: Sequence[str], candidates: Sequence[str]
) -> DataFrame:
    """Return the candidate with the highest validation F1 in each group, with its test metrics.

    F1 is rounded to nine decimal places for comparison, and ties go to the earlier candidate.
    """

    def get_split_metric(split: str, metric: str) -> Column:
        return F.max(F.when(F.col("data_split") == split, F.col(metric)))

    models_df = (
        metrics.filter(F.col("model_name").isin(*candidates))
        .groupBy(*keys, F.col("model_name").alias("best_model"))
        .agg(
            get_split_metric(VALIDATION, "f1_weighted").alias("validation_f1"),
            get_split_metric(TEST, "f1_weighted").alias("test_f1"),
            get_split_metric(TEST, "accuracy").alias("test_accuracy"),
        )
        .dropna(subset="validation_f1")
        .fillna(0.0, ["test_f1", "test_accuracy"])
    )
    tie_breaker = F.array_position(F.lit(list(candidates)), F.col("best_model"))
    return first_per_group(
        models_df, keys, [F.round("validation_f1", 9).desc(), tie_breaker]
    )


def top_misclassifications(
    predictions: DataFrame, keys: Sequence[str], limit: int = 3
) -> DataFrame:
    """Return the highest-confidence test errors per group, true label and predicted label."""
    group_cols = [*keys, "true_label", "predicted_label"]
    errors_df = (
        only(predictions, TEST)
        .filter("true_label != predicted_label")
        .select("score_id", *group_cols, "confidence")
        .distinct()
    )
    top_errors_df = top_n_per_group(
        errors_df, group_cols, [F.desc("confidence"), "score_id"], limit, "error_rank"
    )
    return top_errors_df.select("score_id", *group_cols, "error_rank", "confidence")
