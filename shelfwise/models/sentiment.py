"""Train, save and load the three baseline sentiment models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.cluster import run_in_parallel, materialize, release_materialized
from shelfwise.functions import scores
from shelfwise.functions.common import explode_structs, record
from shelfwise.functions.ratings import LABELS
from shelfwise.models.linear import PARAMETERS, LinearClassifier, TrainingSet
from shelfwise.models.logistic import fit_logistic_regression
from shelfwise.models.naive_bayes import fit_naive_bayes
from shelfwise.models.svm import fit_linear_svm
from shelfwise.models.tfidf import VOCABULARY_SCHEMA, Vectorizer
from shelfwise.operators.classification import with_probabilities
from shelfwise.operators.lexicon import Lexicon
from shelfwise.settings import PRIMARY_FEATURES, FeatureProfile
from shelfwise.sources import files
from shelfwise.sources.tables import read_parquet
from shelfwise.sources.word_rules import load_lexicon, save_lexicon

TEXT_COLUMN = "review_text_processed"
# Model names, in tie-breaking order.
LOGISTIC_REGRESSION, NAIVE_BAYES, LINEAR_SVM = BASELINES = (
    "tfidf_logreg_v1",
    "tfidf_nb_v1",
    "tfidf_svm_v1",
)
_FIT_FUNCTIONS: dict[str, Callable[[TrainingSet], LinearClassifier]] = {
    LOGISTIC_REGRESSION: fit_logistic_regression,
    NAIVE_BAYES: fit_naive_bayes,
    LINEAR_SVM: fit_linear_svm,
}


def read_model_tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the parameter and vocabulary tables of a saved model."""
    return (
        read_parquet(spark, f"{path}/parameters", PARAMETERS, "Sentiment model"),
        read_parquet(
            spark, f"{path}/vocabulary", VOCABULARY_SCHEMA, "Sentiment model vocabulary"
        ),
    )


@dataclass(frozen=True)
class SentimentModel:
    """A TF-IDF vectorizer and a classifier trained on its features."""

    vectorizer: Vectorizer
    classifier: LinearClassifier

    def score(self, documents: DataFrame) -> DataFrame:
        """Score documents, replacing review_text_processed with class_scores."""
        features_df = self.vectorizer.transform(documents, TEXT_COLUMN)
        return self.classifier.score(features_df).drop(TEXT_COLUMN, "vector")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as two small Parquet tables."""
        parameters_df = self.classifier.to_table(spark)
        vocabulary_df = self.vectorizer.to_table(spark)
        run_in_parallel(
            spark,
            lambda: files.write_parquet(parameters_df, f"{path}/parameters"),
            lambda: files.write_parquet(vocabulary_df, f"{path}/vocabulary"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SentimentModel:
        """Load a model written by `save`."""
        parameters_df, vocabulary_df = read_model_tables(spark, path)
        return cls(
            Vectorizer.from_table(vocabulary_df),
            LinearClassifier.from_table(parameters_df),
        )


@dataclass(frozen=True)
class TextScorer:
    """Scores raw text using a model and the lexicon that preprocessed its training data."""

    model: SentimentModel
    lexicon: Lexicon

    def answer(self, requests: DataFrame, decimals: int | None = 4) -> DataFrame:
        """Predict sentiment, confidence and probabilities for distinct (request_id, review_text) rows."""
        processed_df = self.lexicon.process(requests, key="request_id").select(
            "request_id", TEXT_COLUMN
        )
        return with_probabilities(self.model.score(processed_df), decimals)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and lexicon in one directory."""
        run_in_parallel(
            spark,
            partial(self.model.save, spark, path),
            partial(save_lexicon, self.lexicon, f"{path}/word_rules"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextScorer:
        """Load a scorer written by `save`."""
        return cls(
            SentimentModel.load(spark, path), load_lexicon(spark, f"{path}/word_rules")
        )


def fit_models(
    train_reviews: DataFrame,
    model_names: Sequence[str] = BASELINES,
    profile: FeatureProfile = PRIMARY_FEATURES,
) -> dict[str, SentimentModel]:
    """Fit the named models on materialized reviews, sharing one vocabulary and feature table."""
    vectorizer = Vectorizer.fit(train_reviews, TEXT_COLUMN, profile)
    features_df = vectorizer.transform(train_reviews, TEXT_COLUMN).select(
        "sentiment_label", "vector"
    )
    if set(model_names) != {NAIVE_BAYES}:
        features_df = materialize(features_df)
    training_set = TrainingSet.summarize(features_df, vectorizer.size)
    fit_jobs = (partial(_FIT_FUNCTIONS[name], training_set) for name in model_names)
    classifiers = run_in_parallel(train_reviews.sparkSession, *fit_jobs)
    release_materialized(features_df)
    return {
        name: SentimentModel(vectorizer, classifier)
        for name, classifier in zip(model_names, classifiers)
    }


def predict_with_all(
    models: dict[str, SentimentModel], documents: DataFrame
) -> DataFrame:
    """Return one row per document and model, with model_name and predicted_label.

    Each text is vectorized only once, so the models must come from the same `fit_models` call.
    """
    stacked_classifier = LinearClassifier(
        np.vstack([model.classifier.coefficients for model in models.values()]),
        np.hstack([model.classifier.intercepts for model in models.values()]),
    )
    scored_df = SentimentModel(
        next(iter(models.values())).vectorizer, stacked_classifier
    ).score(documents)
    num_classes = len(LABELS)
    predictions = explode_structs(
        record(
            model_name=name,
            predicted_label=scores.argmax_label(
                F.slice("class_scores", index * num_classes + 1, num_classes)
            ),
        )
        for index, name in enumerate(models)
    )
    return scored_df.select(
        *(name for name in documents.columns if name != TEXT_COLUMN), predictions
    )
