"""Review data profiling job."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.cluster import (
    run_in_parallel,
    materialize,
    release_materialized,
    repartition_small_scan,
)
from shelfwise.operators import profile, validation
from shelfwise.plans.project import RAW, Project
from shelfwise.sources import files, schemas


def read_basic_stats(project: Project) -> DataFrame:
    """Read the summary statistics written by the profiling job."""
    path = project.path("profile", "basic_stats")
    return files.read_csv(project.spark, path, schemas.BASIC_STATS)


def _select_examples(measured: DataFrame, raw: DataFrame) -> DataFrame:
    """Select example rows without their text, then fetch the text using predicate pushdown."""
    examples_arrow = profile.sentiment_examples(
        measured.select("row_no", "rating")
    ).toArrow()
    texts = raw.filter(F.col("row_no").isin(examples_arrow["row_no"].to_pylist()))
    examples = raw.sparkSession.createDataFrame(examples_arrow)
    with_text = examples.join(texts.select("row_no", "review_text"), "row_no")
    return with_text.select(*examples_arrow.column_names, "review_text").repartition(1)


def profile_reviews(project: Project, source: str = RAW) -> DataFrame:
    """Write all profile tables as CSV plus a text summary, and return the summary statistics.

    Text statistics are materialized once in a narrow DataFrame, then aggregated in parallel.
    """
    spark = project.spark
    cleaning = project.settings.cleaning
    raw = project.read_reviews(source)
    reviews = validation.select_reviews(repartition_small_scan(raw, "row_no"), cleaning)
    text_stats = materialize(profile.compute_text_stats(reviews))
    builders = {
        "basic_stats": partial(profile.basic_stats, text_stats),
        "missing_values": partial(
            profile.missing_values, raw, cleaning.min_text_length
        ),
        "rating_distribution": partial(profile.rating_distribution, text_stats),
        "review_length_summary": partial(profile.review_length_summary, text_stats),
        "review_length_histogram": partial(profile.review_length_histogram, text_stats),
        "reviews_per_key_summary": partial(profile.reviews_per_key_summary, text_stats),
        "sentiment_examples": partial(_select_examples, text_stats, raw),
    }

    def write_table(name: str, build: Callable[[], DataFrame]) -> None:
        files.write_csv(build(), project.path("profile", name))

    run_in_parallel(
        spark, *(partial(write_table, name, build) for name, build in builders.items())
    )
    release_materialized(text_stats)

    stats = read_basic_stats(project)
    lines = sorted(profile.format_summary_lines(stats).collect())
    summary = "".join(f"{line}\n" for _, line in lines)
    files.write_text(spark, project.path("profile", "summary.txt"), summary)
    return stats
