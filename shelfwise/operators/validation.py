"""Validation and labelling of raw reviews.

Raw reviews have the string columns item_id, user_id, rating, review_text, summary and review_time.
Any other column, such as row_no, is passed through unchanged.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.common import aggregate_to_rows, record
from shelfwise.functions.ratings import parse_rating, sentiment_label, sentiment_name
from shelfwise.functions.text import clean_basic
from shelfwise.ordering import find_keys_at_ranks
from shelfwise.settings import CleaningSettings

MIN_TEXT_LENGTH = CleaningSettings.min_text_length
VALID = "valid"


def _build_validation_rules(min_text_length: int) -> dict[str, Column]:
    """Return the conditions a review must meet, in evaluation order, keyed by rejection reason."""
    return {
        "missing_item": F.trim("item_id") != "",
        "missing_user": F.trim("user_id") != "",
        "missing_rating": F.trim("rating") != "",
        "bad_rating": parse_rating(F.col("rating")).isNotNull(),
        "missing_text": F.col("review_text").isNotNull(),
        "short_text": F.length("review_text") >= min_text_length,
    }


def is_valid(min_text_length: int = MIN_TEXT_LENGTH) -> Column:
    """Return a predicate that is true if a raw review passes all rules, otherwise false or null."""
    return reduce(operator.and_, _build_validation_rules(min_text_length).values())


def validate_reviews(
    raw: DataFrame, min_text_length: int = MIN_TEXT_LENGTH
) -> DataFrame:
    """Return the valid reviews with trimmed ids, a numeric rating and a sentiment label."""
    typed = raw.filter(is_valid(min_text_length)).withColumns(
        {
            "item_id": F.trim("item_id"),
            "user_id": F.trim("user_id"),
            "rating": F.col("rating").try_cast("float"),
            "summary": F.coalesce("summary", F.lit("")),
        }
    )
    label = sentiment_label(F.col("rating"))
    return typed.withColumns(
        {"sentiment_label": label, "sentiment_text": sentiment_name(label)}
    )


def with_clean_text(reviews: DataFrame) -> DataFrame:
    """Add review_text_clean, the review text normalized to plain lowercase words."""
    return reviews.withColumn("review_text_clean", clean_basic(F.col("review_text")))


def build_reject_report(
    raw: DataFrame, min_text_length: int = MIN_TEXT_LENGTH
) -> DataFrame:
    """Count valid and rejected reviews, grouping rejects by the first rule they fail."""
    rules = _build_validation_rules(min_text_length)
    failures = [
        F.when(~condition.eqNullSafe(True), name) for name, condition in rules.items()
    ]
    outcomes = raw.select(F.coalesce(*failures, F.lit(VALID)).alias("outcome"))
    counts = (
        record(outcome=name, row_count=F.count_if(outcomes.outcome == name))
        for name in [*rules, VALID]
    )
    return aggregate_to_rows(outcomes, counts)


def sample_reviews(reviews: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Sample each review with probability `fraction`; a fraction outside (0, 1) keeps all rows.

    Sampling hashes row_no, so it is deterministic across partitioning and retries. The hash is
    independent of the one that assigns the splits.
    """
    if not 0 < fraction < 1:
        return reviews
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_no"), 1)
    return reviews.filter(row_hash < int(fraction * 2**63))


def cap_reviews(reviews: DataFrame, max_rows: int) -> DataFrame:
    """Return the first `max_rows` reviews in file order; 0 or less keeps all rows.

    The cutoff row_no is looked up and applied as a filter, which is pushed down to the scan.
    A limit would instead send the selected rows through a single task.
    """
    if max_rows <= 0:
        return reviews
    row_no = F.col("row_no")
    cutoffs = find_keys_at_ranks(
        reviews,
        F.lit("all"),
        row_no,
        row_no,
        lambda count: [max_rows] if count > max_rows else [],
    )
    return reviews.filter(row_no <= cutoffs["all"][0]) if cutoffs else reviews


def select_reviews(raw: DataFrame, settings: CleaningSettings) -> DataFrame:
    """Validate, sample and cap the raw reviews, in that order, to produce a job's input."""
    valid = validate_reviews(raw, settings.min_text_length)
    sampled = sample_reviews(valid, settings.sample_fraction, settings.seed)
    return cap_reviews(sampled, settings.max_rows)
