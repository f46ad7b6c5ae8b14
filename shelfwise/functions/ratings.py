"""Expressions for parsing star ratings and deriving sentiment labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.common import is_finite

# Sentiment names, indexed by label.
SENTIMENT_NAMES = ("Negative", "Neutral", "Positive")
LABELS = (0, 1, 2)

_DECIMAL_NUMBER = (
    r"\A *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)


def parse_rating(text: Column) -> Column:
    """Parse a decimal string as a finite float. Other values, such as 'NaN' or '4f', give null."""
    rating = text.try_cast("float")
    return F.when(text.rlike(_DECIMAL_NUMBER) & is_finite(rating), rating)


def sentiment_label(rating: Column) -> Column:
    """Map a rating to a label: 0 if at most 2, 1 if exactly 3, otherwise 2 (including 2.5)."""
    return F.when(rating <= 2, 0).when(rating == 3, 1).otherwise(2)


def sentiment_name(label: Column) -> Column:
    """Return the display name of a label."""
    return F.get(F.lit(list(SENTIMENT_NAMES)), label)


def rating_to_sentiment(rating: Column) -> Column:
    """Return the sentiment name for an integer rating from 1 to 5, or null for other ratings."""
    return F.when(rating.isin(1, 2, 3, 4, 5), sentiment_name(sentiment_label(rating)))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to the range [`low`, `high`]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
