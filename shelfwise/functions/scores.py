"""Expressions for raw class scores: arrays with one margin or log score per sentiment label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.common import is_finite, total
from shelfwise.functions.ratings import LABELS, SENTIMENT_NAMES


def has_valid_scores(scores: Column) -> Column:
    """Check that there is exactly one finite score per label."""
    return (F.size(scores) == len(LABELS)) & F.forall(scores, is_finite)


def argmax_label(scores: Column) -> Column:
    """Return the highest-scoring label, breaking ties by lowest label."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def softmax(scores: Column) -> Column:
    """Convert scores to class probabilities, subtracting the maximum first to avoid overflow."""
    max_score = F.array_max(scores)
    exp_scores = [F.exp(F.get(scores, label) - max_score) for label in LABELS]
    exp_sum = total(exp_scores)
    return F.array(*(exp_score / exp_sum for exp_score in exp_scores))


def per_label_columns(values: Column, prefix: str) -> list[Column]:
    """Return one column per label, e.g. p_negative, p_neutral and p_positive for prefix 'p'."""
    return [
        values[label].alias(f"{prefix}_{name.lower()}")
        for label, name in enumerate(SENTIMENT_NAMES)
    ]
