"""Normalize book metadata and join it to reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.cluster import materialize
from shelfwise.functions.text import parse_quoted_names
from shelfwise.operators.popularity import popularity_order
from shelfwise.ordering import first_per_group, top_n_per_group


def normalize_catalog(raw_catalog: DataFrame) -> DataFrame:
    """Normalize the catalog to use the reviews' join key, item_id. Keeps all rows, even duplicates."""
    return raw_catalog.select(
        F.trim("title").alias("item_id"),
        F.coalesce("description", F.lit("")).alias("description"),
        "authors",
        "categories",
        "ratings_count",
    )


def with_book_details(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Add in_catalog, authors and categories, deduplicating books by highest ratings_count."""
    dedup_order = [
        F.nanvl("ratings_count", F.lit(None)).desc_nulls_last(),
        F.asc_nulls_last("authors"),
        F.asc_nulls_last("categories"),
    ]
    details_df = first_per_group(
        books.dropna(subset="item_id"), ["item_id"], dedup_order
    ).select("item_id", F.lit(True).alias("in_catalog"), "authors", "categories")
    return reviews.join(materialize(details_df), "item_id", "left").fillna(
        {"in_catalog": False}
    )


def top_books_by_category(
    popularity: DataFrame, books: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the most popular reviewed books in each catalog category."""
    category = F.explode(parse_quoted_names(F.col("categories"))).alias("category")
    categorized_df = (
        books.select("item_id", category).distinct().join(popularity, "item_id")
    )
    return top_n_per_group(
        categorized_df, ["category"], popularity_order(), limit, "category_rank"
    ).select("category", "category_rank", "item_id", "review_count", "popularity_score")
