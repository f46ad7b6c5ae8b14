"""Descriptive statistics for valid reviews.

Exact percentiles keep one counter per distinct value. They are applied here to counts, and counts
that sum to n have fewer than sqrt(2n) + 1 distinct values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.common import aggregate_to_rows, explode_structs, record
from shelfwise.functions.ratings import rating_to_sentiment
from shelfwise.functions.text import word_count
from shelfwise.operators.validation import MIN_TEXT_LENGTH, is_valid
from shelfwise.ordering import (
    with_bounded_row_number,
    top_n_per_group,
    with_global_row_number,
)

REVIEW_COLUMNS = (
    "item_id",
    "user_id",
    "rating",
    "review_text",
    "summary",
    "review_time",
)
QUARTILES = (0.25, 0.5, 0.75)
MAX_COUNTED_RATINGS = 100_000

_SUMMARY_CAPTIONS = {
    "rows": "Reviews profiled",
    "unique_users": "Distinct readers",
    "unique_items": "Distinct books",
    "duplicate_rows": "Repeats of the same reader, book, text and rating",
    "avg_rating": "Mean rating",
    "median_rating": "Median rating",
}


def compute_text_stats(reviews: DataFrame) -> DataFrame:
    """Replace the review text with its word count and SHA-256 digest to avoid shuffling text."""
    text = F.col("review_text")
    return reviews.select(
        "row_no",
        "user_id",
        "item_id",
        "rating",
        word_count(text).alias("review_words"),
        F.unhex(F.sha2(text, 256)).alias("text_digest"),
    )


def missing_values(raw: DataFrame, min_text_length: int = MIN_TEXT_LENGTH) -> DataFrame:
    """Count nulls per column before and after validation, ranked by the raw null count."""
    flagged = raw.withColumn("is_valid", is_valid(min_text_length))

    def count_nulls(name: str) -> Column:
        is_null = F.col(name).isNull()
        # Validation replaces a null summary with an empty string.
        stays_null = F.lit(False) if name == "summary" else is_null & flagged.is_valid
        return record(
            column_name=name,
            raw_missing=F.count_if(is_null),
            valid_missing=F.count_if(stays_null),
        )

    counts = aggregate_to_rows(flagged, map(count_nulls, REVIEW_COLUMNS))
    return with_bounded_row_number(
        counts, [-counts.raw_missing, "column_name"], "missing_rank"
    )


def find_duplicate_reviews(measured: DataFrame) -> DataFrame:
    """Return one row per group of duplicate reviews (same user, item, rating and text)."""
    groups = measured.groupBy("user_id", "item_id", "rating", "text_digest").agg(
        F.min("row_no").alias("first_row_no"),
        (F.count("*") - 1).alias("duplicate_rows"),
    )
    return groups.filter(groups.duplicate_rows > 0).select(
        "first_row_no", "user_id", "item_id", "rating", "duplicate_rows"
    )


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Count reviews per rating value."""
    return reviews.groupBy("rating").agg(F.count("*").alias("review_count"))


def label_distribution(reviews: DataFrame) -> DataFrame:
    """Count reviews per sentiment label, ranked by descending frequency."""
    by_label = reviews.groupBy("sentiment_label", "sentiment_text")
    counts = by_label.agg(F.count("*").alias("review_count"))
    return with_bounded_row_number(
        counts, [-counts.review_count, "sentiment_label"], "label_rank"
    )


def describe_counts(df: DataFrame, column: str) -> DataFrame:
    """Summarize a count column in one row: n, mean, sample stddev, min, exact quartiles and max."""
    quartiles = F.percentile(column, list(QUARTILES))
    return df.agg(
        F.count(column).alias("n"),
        F.avg(column).alias("mean_value"),
        F.stddev_samp(column).alias("std_value"),
        F.min(column).alias("min_value"),
        *(
            quartiles[index].alias(f"p{level * 100:.0f}")
            for index, level in enumerate(QUARTILES)
        ),
        F.max(column).alias("max_value"),
    )


def review_length_summary(measured: DataFrame) -> DataFrame:
    """Summarize review lengths in words using `describe_counts`."""
    return describe_counts(measured, "review_words")


def reviews_per_key_summary(reviews: DataFrame) -> DataFrame:
    """Summarize review counts per user and per item using `describe_counts`."""
    by_user, by_item = (
        describe_counts(reviews.groupBy(key).count(), "count").select(
            F.lit(key).alias("key_name"), "*"
        )
        for key in ("user_id", "item_id")
    )
    return by_user.union(by_item)


def review_length_histogram(measured: DataFrame, bins: int = 50) -> DataFrame:
    """Build an equal-width histogram from min to max review length, including empty bins."""
    length_counts = measured.groupBy(F.col("review_words").alias("words")).count()
    min_words = F.min("words")
    max_words = F.max("words")
    # Bounds are doubled so a zero-width range can be padded by half a word using integer math.
    padding = (min_words == max_words).cast("long")
    stats = length_counts.agg(
        F.collect_list(F.struct("words", "count")).alias("lengths"),
        (2 * min_words - padding).alias("low"),
        (2 * (max_words - min_words + padding)).alias("span"),
    ).dropna()
    bin_no = F.col("bin_no")

    def add_if_in_bin(acc: Column, entry: Column) -> Column:
        bin_index = F.call_function(
            "div", bins * (2 * entry.words - stats.low), stats.span
        )
        is_in_bin = F.least(bin_index, F.lit(bins - 1)) == bin_no
        return acc + F.when(is_in_bin, entry["count"]).otherwise(0)

    def bin_edge(index: Column) -> Column:
        return (stats.low + index * stats.span / bins) / 2

    return stats.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        bin_no,
        bin_edge(bin_no).alias("bin_start"),
        bin_edge(bin_no + 1).alias("bin_end"),
        F.aggregate("lengths", F.lit(0).cast("long"), add_if_in_bin).alias(
            "review_count"
        ),
    )


def sentiment_examples(reviews: DataFrame, per_bucket: int = 3) -> DataFrame:
    """Return the first `per_bucket` reviews per sentiment, considering only integer ratings."""
    bucketed = reviews.withColumn(
        "sentiment_bucket", rating_to_sentiment(F.col("rating"))
    )
    bucketed = bucketed.dropna(subset="sentiment_bucket")
    examples = top_n_per_group(
        bucketed, ["sentiment_bucket"], ["row_no"], per_bucket, "example_no"
    )
    return examples.select("sentiment_bucket", "example_no", *reviews.columns)


def median_rating(
    reviews: DataFrame, max_distinct: int = MAX_COUNTED_RATINGS
) -> DataFrame:
    """Compute the exact median rating from value counts, or by sorting if cardinality is high."""
    distribution = rating_distribution(reviews)
    distinct_count, row_count = distribution.agg(
        F.count("*"), F.sum("review_count")
    ).first()
    if distinct_count <= max_distinct:
        return distribution.agg(F.percentile("rating", 0.5, F.col("review_count")))
    ranked = with_global_row_number(
        reviews.select("rating", "row_no"), ["rating", "row_no"], "position"
    )
    return ranked.filter(
        ranked.position.isin((row_count + 1) // 2, row_count // 2 + 1)
    ).agg(F.avg("rating"))


def basic_stats(measured: DataFrame) -> DataFrame:
    """Return the profile's seven summary statistics as (metric, value) rows."""
    duplicate_count = F.coalesce(F.sum("duplicate_rows"), F.lit(0))
    metric_dfs = [
        measured.agg(
            F.count("*").alias("rows"),
            F.lit(len(REVIEW_COLUMNS) + 1).alias("columns"),
            F.avg("rating").alias("avg_rating"),
        ),
        measured.agg(F.count_distinct("user_id").alias("unique_users")),
        measured.agg(F.count_distinct("item_id").alias("unique_items")),
        find_duplicate_reviews(measured).agg(duplicate_count.alias("duplicate_rows")),
        median_rating(measured).toDF("median_rating"),
    ]
    return reduce(
        DataFrame.union, (df.unpivot([], None, "metric", "value") for df in metric_dfs)
    )


def format_summary_lines(stats: DataFrame) -> DataFrame:
    """Format the output of `basic_stats` as numbered summary lines."""
    line_no = F.array_position(F.lit(list(_SUMMARY_CAPTIONS)), stats.metric).cast("int")
    caption = F.element_at(F.lit(list(_SUMMARY_CAPTIONS.values())), line_no)
    number_format = F.when(stats.metric.endswith("_rating"), "%.4f").otherwise("%.0f")
    formatted = F.when(stats.value.isNull(), "none").otherwise(
        F.printf(number_format, stats.value)
    )
    line = F.concat_ws(": ", caption, formatted)
    return stats.filter(line_no > 0).select(
        line_no.alias("line_no"), line.alias("line")
    )


def approx_basic_stats(reviews: DataFrame) -> DataFrame:
    """Compute exact counts and means and approximate distinct ids, per sentiment and for 'All'.

    Runs in one pass without shuffling ids. The HLL sketches have a standard error of about 0.6%.
    """
    exact_aggs = [
        F.count("rating").alias("review_count"),
        F.avg("rating").alias("avg_rating"),
    ]
    approx_aggs = [
        F.hll_sketch_estimate(F.hll_sketch_agg(key, 15)).alias(name)
        for key, name in (("user_id", "unique_users"), ("item_id", "unique_items"))
    ]
    exploded = reviews.select(
        F.explode(F.array("sentiment_text", F.lit("All"))).alias("sentiment_text"),
        "rating",
        "user_id",
        "item_id",
    )
    overall_row = reviews.sparkSession.range(1, numPartitions=1).select(
        F.lit("All").alias("sentiment_text")
    )
    return (
        exploded.unionByName(overall_row, allowMissingColumns=True)
        .groupBy("sentiment_text")
        .agg(*exact_aggs, *approx_aggs)
    )


def approx_profile_quantiles(measured: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate quartiles of review length and reviews per id (relative rank error: 1/accuracy)."""
    measures = {
        "review_words": measured.select(F.col("review_words").alias("count")),
        "reviews_per_user": measured.groupBy("user_id").count(),
        "reviews_per_item": measured.groupBy("item_id").count(),
    }
    quantile_dfs = [
        df.agg(
            F.lit(name).alias("measure"),
            F.count("*").alias("n"),
            F.percentile_approx("count", list(QUARTILES), accuracy).alias("estimates"),
        )
        for name, df in measures.items()
    ]
    quantile_rows = explode_structs(
        record(quantile_level=level, n=F.col("n"), estimate=F.get("estimates", index))
        for index, level in enumerate(QUARTILES)
    )
    return reduce(DataFrame.union, quantile_dfs).select("measure", quantile_rows)
