"""TF-IDF features: raw counts times (ln((1 + num_docs) / (1 + doc_count)) + 1), L2-normalized.

MLlib's estimators give different results: they break ties between terms nondeterministically and
omit the trailing + 1 from the IDF.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.cluster import run_in_parallel, materialize_with_metrics
from shelfwise.functions.common import aggregate_to_rows, record
from shelfwise.functions.vectors import SPARSE_VECTOR, SparseRows, to_numpy
from shelfwise.operators.terms import count_terms, term_statistics, text_slices
from shelfwise.ordering import with_bounded_row_number, top_n_rows
from shelfwise.settings import FeatureProfile

VOCABULARY_SCHEMA = (
    "term string, term_index int, doc_count bigint, total_count bigint, idf double"
)
# TF-IDF weighting does not aggregate across texts, so larger slices would mostly cost memory.
_TFIDF_SLICE_BYTES = 1 << 18


def _is_eligible(profile: FeatureProfile, num_docs: int) -> Column:
    max_docs = math.floor(num_docs * Fraction(str(profile.max_doc_share)))
    in_range = F.col("doc_count").between(profile.min_docs, max_docs)
    return in_range if profile.word_pairs else in_range & ~F.col("term").contains(" ")


def _select_top_terms(
    term_stats: DataFrame, profile: FeatureProfile, num_docs: int
) -> DataFrame:
    eligible_df = term_stats.filter(_is_eligible(profile, num_docs))
    top_terms_df = top_n_rows(
        eligible_df, [F.desc("total_count"), F.asc("term")], profile.max_terms
    )
    idf = (F.log((1 + num_docs) / (1 + F.col("doc_count"))) + 1).alias("idf")
    indexed_df = with_bounded_row_number(top_terms_df, ["term"], "term_index", start=0)
    return indexed_df.select("term", "term_index", "doc_count", "total_count", idf)


def fit_vocabulary(
    documents: DataFrame, text_col: str, profile: FeatureProfile
) -> DataFrame:
    """Return the most frequent eligible terms in materialized documents, indexed in code-point order."""
    term_stats_df = term_statistics(documents, text_col, profile.word_pairs)
    return _select_top_terms(term_stats_df, profile, documents.count())


def _compute_tfidf(texts: pa.Array, terms: pa.Array, idf: np.ndarray) -> SparseRows:
    batch_terms, counts = count_terms(
        texts, bool(pc.any(pc.match_substring(terms, " ")).as_py())
    )
    columns = to_numpy(pc.index_in(batch_terms, terms).fill_null(-1))[counts.columns]
    matched_idx = np.flatnonzero(columns >= 0)
    matched_idx = matched_idx[
        np.argsort(counts.rows[matched_idx] * len(terms) + columns[matched_idx])
    ]
    rows = counts.rows[matched_idx]
    columns = columns[matched_idx]
    weights = counts.values[matched_idx] * idf[columns]
    norms = np.sqrt(np.bincount(rows, weights**2))
    return SparseRows(len(texts), rows, columns, weights / norms[rows])


def _vectorize_batch(texts: pa.Array, terms: pa.Array, idf: np.ndarray) -> pa.Array:
    chunks = (
        _compute_tfidf(texts[rows], terms, idf)
        for rows in text_slices(texts, _TFIDF_SLICE_BYTES)
    )
    return pa.concat_arrays([chunk.to_arrow() for chunk in chunks])


@dataclass(frozen=True)
class Vectorizer:
    """A fitted TF-IDF vectorizer holding at most its profile's max_terms terms, in index order."""

    vocabulary: pa.Table

    @classmethod
    def fit(cls, documents: DataFrame, text_col: str, profile: FeatureProfile) -> Self:
        """Fit on the `text_col` column of materialized documents."""
        return cls.from_table(fit_vocabulary(documents, text_col, profile))

    @classmethod
    def from_table(cls, vocabulary: DataFrame) -> Self:
        """Build a vectorizer from the output of `fit_vocabulary`."""
        return cls(vocabulary.toArrow().sort_by("term_index"))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame with the output schema of `fit_vocabulary`."""
        return spark.createDataFrame(self.vocabulary)

    @property
    def size(self) -> int:
        """The number of terms."""
        return self.vocabulary.num_rows

    def transform(
        self, documents: DataFrame, text_col: str, output_col: str = "vector"
    ) -> DataFrame:
        """Add `output_col`: a sparse unit vector, or the zero vector if no term is in the vocabulary."""
        broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(
            (self.vocabulary["term"].combine_chunks(), to_numpy(self.vocabulary["idf"]))
        )

        @F.arrow_udf(SPARSE_VECTOR)
        def tfidf_vector(texts: pa.Array) -> pa.Array:
            return _vectorize_batch(texts, *broadcast_vocabulary.value)

        return documents.withColumn(output_col, tfidf_vector(text_col))

    def term_weights(self, vectors: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Explode the `vector` column into rows of `keys`, term and weight."""
        entries = F.inline(F.arrays_zip("vector.indices", "vector.values"))
        weights_df = vectors.select(*keys, entries.alias("term_index", "weight"))
        vocabulary_df = F.broadcast(self.to_table(vectors.sparkSession))
        return weights_df.join(vocabulary_df, "term_index").select(
            *keys, "term", "weight"
        )


def compare_profiles(
    documents: DataFrame, text_col: str, profiles: Sequence[FeatureProfile]
) -> DataFrame:
    """Report each profile's vocabulary and feature matrix sizes on materialized documents.

    All profiles share one term count aggregation and one additional pass over the documents.
    """
    num_docs = documents.count()
    term_stats_df = term_statistics(
        documents, text_col, any(profile.word_pairs for profile in profiles)
    )
    candidate_terms_df, eligible_counts = materialize_with_metrics(
        term_stats_df.filter(
            term_stats_df.doc_count >= min(profile.min_docs for profile in profiles)
        ),
        **{
            profile.name: F.count_if(_is_eligible(profile, num_docs))
            for profile in profiles
        },
    )
    vocabulary_dfs = (
        _select_top_terms(candidate_terms_df, profile, num_docs) for profile in profiles
    )
    vectorizers = run_in_parallel(
        documents.sparkSession,
        *(partial(Vectorizer.from_table, df) for df in vocabulary_dfs),
    )

    summaries = []
    for profile, vectorizer in zip(profiles, vectorizers):
        documents = vectorizer.transform(documents, text_col, profile.name)
        num_nonzero = F.size(F.col(profile.name).indices)
        summary = record(
            profile_name=profile.name,
            eligible_terms=F.lit(eligible_counts[profile.name]).cast("long"),
            vocabulary_size=F.lit(vectorizer.size).cast("long"),
            nonzero_weights=F.coalesce(F.sum(num_nonzero), F.lit(0)),
            empty_reviews=F.count_if(num_nonzero == 0),
        )
        summaries.append(summary)
    return aggregate_to_rows(documents, summaries)
