"""Quality filtering with heuristic rules, followed by an isolation forest on the rule statistics."""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.cluster import release_materialized, scratch_scope
from shelfwise.llm import arrays
from shelfwise.llm.frames import KEY, select_keyed_texts, checkpoint, text_or_empty
from shelfwise.llm.isolation_forest import IsolationForest
from shelfwise.ordering import top_n_rows

# Character count statistics, mapped to the characters they count.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": string.punctuation,
    "n_capitals": string.ascii_uppercase,
}
STATISTICS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_dup_lines",
    "n_repeat_words",
)
# The forest's features are ratios, so that document length alone is not treated as an anomaly.
# Repetition is left to its heuristic rule, since a small amount is rare but harmless.
_RATIO_FEATURES = (
    ("word_chars", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_capitals", "word_chars"),
)
_SCORE_STEPS = 1_000


@dataclass(frozen=True)
class QualitySettings:
    """Settings for the heuristic rules and the isolation forest.

    The forest is fitted on at most `max_fit_rows` labelled rows. Trees are small because
    low-quality documents form clusters, whose members would mask each other in larger samples.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    trees: int = 100
    rows_per_tree: int = 64
    max_fit_rows: int = 5_000
    seed: int = 42


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines, offsets = arrays.to_ragged(pc.split_pattern(texts, "\n"))
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    rows = arrays.offsets_to_row_indices(offsets)[has_word]
    distinct_line_rows = np.unique(
        arrays.factorize(lines)[has_word] * len(texts) + rows
    ) % len(texts)
    return np.bincount(rows, minlength=len(texts)) - np.bincount(
        distinct_line_rows, minlength=len(texts)
    )


def _in_repeated_trigram(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag each word that belongs to a trigram occurring more than once in its text."""
    rows = arrays.offsets_to_row_indices(offsets)
    starts = np.flatnonzero(rows[:-2] == rows[2:])
    ngram_ids = rows[starts]
    for shift in range(3):
        ngram_ids = arrays.factorize(
            ngram_ids * len(word_ids) + word_ids[starts + shift]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(word_ids), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return covered


def _compute_text_statistics(texts: pa.Array) -> pa.Array:
    words, offsets = arrays.split_words(texts)
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    data, byte_offsets = arrays.to_bytes(encoded.dictionary)
    per_word_counts = [pc.utf8_length(encoded.dictionary).to_numpy()]
    for characters in _CHARACTER_CLASSES.values():
        in_class = np.isin(np.arange(256), list(characters.encode()))
        per_word_counts.append(arrays.row_sums(in_class[data], byte_offsets))
    columns = [
        np.diff(offsets),
        *(arrays.row_sums(counts[word_ids], offsets) for counts in per_word_counts),
        _count_duplicate_lines(texts),
        arrays.row_sums(_in_repeated_trigram(word_ids, offsets), offsets),
    ]
    return pa.StructArray.from_arrays(columns, STATISTICS)


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return a checkpointed DataFrame with each row's `KEY` and `STATISTICS`.

    `word_chars` counts code points in words, `n_dup_lines` counts non-blank lines that duplicate an
    earlier line, and `n_repeat_words` counts words in trigrams that occur more than once in the
    text. All statistics are 0 for a text with no words.
    """

    @F.arrow_udf(", ".join(f"{name} bigint" for name in STATISTICS))
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return arrays.map_chunks(_compute_text_statistics, texts, arrays.MEGABYTE)

    with_struct = select_keyed_texts(docs).select(
        *KEY, compute_statistics("text").alias("statistics")
    )
    return checkpoint(with_struct.select(*KEY, "statistics.*"))


def _build_features(statistics: Mapping[str, np.ndarray]) -> np.ndarray:
    ratios = (
        statistics[numer] / np.maximum(statistics[denom], 1)
        for numer, denom in _RATIO_FEATURES
    )
    return np.column_stack(list(ratios))


def _statistics_to_dict(statistics: pa.StructArray) -> dict[str, np.ndarray]:
    return {name: statistics.field(name).to_numpy() for name in STATISTICS}


def _violates_rules[Values: (Column, np.ndarray)](
    statistics: Mapping[str, Values] | DataFrame, settings: QualitySettings
) -> Values:
    num_words = statistics["n_words"]
    num_repeated = statistics["n_repeat_words"]
    return (num_words < settings.min_words) | (
        100 * num_repeated > settings.max_repeated_percent * num_words
    )


def _anomaly_score(forest: IsolationForest) -> Column:
    @F.arrow_udf("double")
    def anomaly(statistics: pa.Array) -> pa.Array:
        return pa.array(forest.score(_build_features(_statistics_to_dict(statistics))))

    return anomaly(F.struct(*STATISTICS))


def _count_errors_by_threshold(
    labels: np.ndarray, score_bins: np.ndarray, weights: np.ndarray | int = 1
) -> np.ndarray:
    """Count the misclassified labelled rows when each score bin is used as the threshold."""
    counts = np.zeros((2, _SCORE_STEPS + 1))
    np.add.at(counts, (labels, score_bins), weights)
    bad_accepted, good_accepted = counts.cumsum(axis=1)
    return bad_accepted + good_accepted[-1] - good_accepted


def _fit_forest(
    features: np.ndarray, labels: np.ndarray, settings: QualitySettings
) -> IsolationForest:
    """Fit an isolation forest, using backward feature elimination to reduce misclassifications."""

    def fit_and_evaluate(
        feature_mask: np.ndarray,
    ) -> tuple[float, IsolationForest, np.ndarray]:
        forest_params = settings.trees, settings.rows_per_tree
        forest = IsolationForest.fit(
            features * feature_mask, *forest_params, settings.seed
        )
        score_bins = np.ceil(forest.score(features) * _SCORE_STEPS).astype(int)
        return (
            _count_errors_by_threshold(labels, score_bins).min(),
            forest,
            feature_mask,
        )

    feature_ids = np.arange(len(_RATIO_FEATURES))
    errors, forest, feature_mask = fit_and_evaluate(feature_ids >= 0)
    while errors and feature_mask.sum() > 1:
        trials = (
            fit_and_evaluate(feature_mask & (feature_ids != dropped))
            for dropped in feature_ids[feature_mask]
        )
        best = min(trials, key=lambda trial: trial[0])
        if best[0] >= errors:
            break
        errors, forest, feature_mask = best
    return forest


def _calibrate_threshold(labelled: DataFrame, forest: IsolationForest) -> float:
    """Return the threshold that misclassifies the fewest labelled rows, taking the middle one on ties."""
    scored = labelled.select(
        "quality", F.ceil(_anomaly_score(forest) * _SCORE_STEPS).alias("step")
    )
    labels, score_bins, counts = map(
        np.array, scored.groupBy("quality", "step").count().toArrow()
    )
    if len(set(labels)) < 2:
        return math.inf
    errors = _count_errors_by_threshold(labels, score_bins, counts)
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_STEPS)


@dataclass(frozen=True)
class QualityModel:
    """A filter that keeps documents passing the rules with an anomaly score of at most `threshold`."""

    settings: QualitySettings
    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> QualityModel:
        """Fit on `compute_rule_statistics` output and `labels` (`doc_id`, `quality`: 1 good, 0 bad).

        The forest is trained on a bounded sample of the labelled rows that pass the heuristic
        rules, and the threshold is calibrated on all such rows. Other label values and null ids are
        ignored; an id with both labels counts as bad. Unless both classes are present, only the
        heuristic rules reject documents.
        """
        valid_labels = labels.filter(F.col("quality").isin(0, 1))
        doc_labels = valid_labels.groupBy("doc_id").agg(
            F.min("quality").cast("int").alias("quality")
        )
        passing = statistics.filter(~_violates_rules(statistics, settings))
        labelled = checkpoint(
            passing.join(doc_labels, "doc_id").withColumn("draw", F.xxhash64(*KEY))
        )
        sample_table = (
            top_n_rows(labelled, ["draw"], settings.max_fit_rows)
            .toArrow()
            .sort_by("draw")
        )
        sample = {
            name: sample_table[name].to_numpy() for name in (*STATISTICS, "quality")
        }
        forest = _fit_forest(_build_features(sample), sample["quality"], settings)
        threshold = _calibrate_threshold(labelled, forest)
        release_materialized(labelled)
        return cls(settings, forest, threshold)

    def verdicts(self, statistics: DataFrame) -> DataFrame:
        """Add `base_failed` (rule violation), `anomaly` and `kept` to `compute_rule_statistics` output."""
        failed = _violates_rules(statistics, self.settings)
        anomaly = _anomaly_score(self.forest)
        scored = statistics.withColumns({"base_failed": failed, "anomaly": anomaly})
        return scored.withColumn(
            "kept", ~scored.base_failed & (scored.anomaly <= self.threshold)
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the documents that pass the filter, preserving all columns. Requires no shuffle."""
        settings = self.settings
        forest = self.forest
        threshold = self.threshold

        def passes_filter(texts: pa.Array) -> pa.Array:
            statistics = _statistics_to_dict(
                arrays.map_chunks(_compute_text_statistics, texts, arrays.MEGABYTE)
            )
            is_inlier = forest.score(_build_features(statistics)) <= threshold
            return pa.array(is_inlier & ~_violates_rules(statistics, settings))

        return docs.filter(F.arrow_udf(passes_filter, "boolean")(text_or_empty()))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Fit a quality model on `docs` and `labels` and return the documents that pass it.

    Text statistics are computed a second time, since joining the predictions back would shuffle
    the corpus.
    """
    with scratch_scope():
        return QualityModel.fit(compute_rule_statistics(docs), labels, settings).filter(
            docs
        )
