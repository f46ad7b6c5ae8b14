"""Project input paths and job output layout."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.lexicon import Lexicon, word_rules
from shelfwise.settings import Settings
from shelfwise.sources import schemas
from shelfwise.sources.tables import (
    empty_table,
    read_cleaned_reviews,
    read_parquet,
    read_raw_reviews,
)

RAW, CLEANED = SOURCES = ("raw", "cleaned")

# Maps each job artifact to its path relative to the output directory.
LAYOUT = {
    "cleaned": "data/cleaned",
    "processed": "data/processed",
    "splits": "data/splits",
    "training_set": "data/training_set",
    "word_rules": "data/word_rules",
    "preprocess_metadata": "data/preprocess_metadata.json",
    "sentiment_models": "models/sentiment",
    "sentiment_metrics": "models/sentiment/metrics.json",
    "transformer_metrics": "models/transformer/metrics.json",
    "popularity": "models/recommender/popularity",
    "factors": "models/recommender/factors",
    "content": "models/recommender/content",
    "recommendations": "models/recommender/lists",
    "registry": "models/registry",
    "tracking": "models/tracking",
    "profile": "reports/profile",
    "sentiment_reports": "reports/sentiment",
    "recommender_metrics": "reports/recommender_metrics.json",
    "latest_runs": "reports/latest_runs",
    "comparison_report": "reports/mode_comparison.json",
    "final_report": "reports/final_report.json",
    "reported_models": "reports/final_report_models",
}


def validate_choice(kind: str, value: str, choices: tuple[str, ...]) -> None:
    """Raise ValueError if `value` is not one of `choices`."""
    if value not in choices:
        raise ValueError(f"Unknown {kind} {value!r}; choose from {', '.join(choices)}")


def now_utc() -> str:
    """Return the current UTC time as an ISO 8601 string."""
    return datetime.now(UTC).isoformat()


@dataclass(frozen=True)
class Project:
    """A project's input paths, output directory and settings.

    Stop words default to Spark's English list. Lemmatization is skipped if no lemma table is
    provided.
    """

    spark: SparkSession
    output: str
    reviews: str | None = None
    stop_words: str | None = None
    lemma_forms: str | None = None
    settings: Settings = Settings()

    def path(self, artifact: str, *parts: str) -> str:
        """Return the path of an artifact in `LAYOUT`, with any `parts` appended."""
        return "/".join([self.output.rstrip("/"), LAYOUT[artifact], *parts])

    def export_path(self) -> str:
        """Return the path of the raw review export, or raise ValueError if it is not set."""
        if self.reviews is None:
            raise ValueError(
                "This step reads the raw review export, but no path to it was given"
            )
        return self.reviews

    def read_reviews(self, source: str) -> DataFrame:
        """Read reviews for validation from the 'raw' export or the stored 'cleaned' table."""
        validate_choice("source", source, SOURCES)
        if source == CLEANED:
            return read_cleaned_reviews(self.spark, self.path("cleaned"))
        return read_raw_reviews(self.spark, self.export_path())

    def lexicon(self, decode_entities: bool = True) -> Lexicon:
        """Build the stop-word and lemma lexicon for preprocessing. Saved models use their own."""
        return Lexicon(
            word_rules(self._stop_words(), self._lemma_forms()), decode_entities
        )

    def _stop_words(self) -> DataFrame:
        if self.stop_words:
            return read_parquet(
                self.spark, self.stop_words, schemas.STOP_WORDS, "Stop words"
            )
        default_stop_words = F.lit(StopWordsRemover.loadDefaultStopWords("english"))
        return self.spark.range(1).select(
            F.explode(default_stop_words).alias("stop_word")
        )

    def _lemma_forms(self) -> DataFrame:
        if self.lemma_forms:
            return read_parquet(
                self.spark, self.lemma_forms, schemas.LEMMA_FORMS, "Lemma forms"
            )
        return empty_table(self.spark, schemas.LEMMA_FORMS)
