"""Queries that train and apply the sentiment classifiers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from shelfwise.cluster import new_scratch_path
from shelfwise.functions import scores
from shelfwise.models import sentiment as models
from shelfwise.models.naive_bayes import describe_naive_bayes
from shelfwise.operators.splits import TEST, TRAIN, VALIDATION, only
from shelfwise.plans import sentiment
from shelfwise.plans.preprocessing import preprocess
from shelfwise.plans.project import Project
from shelfwise.queries import inputs
from shelfwise.queries.text import materialize_split_texts
from shelfwise.sources.tables import read_table


def save_naive_bayes(spark: SparkSession, data_dir: str) -> str:
    """Fit naive Bayes on the train set, save it to a scratch directory and return its path."""
    train = only(materialize_split_texts(spark, data_dir), TRAIN)
    model_path = new_scratch_path(spark, "model")
    model = models.fit_models(train, [models.NAIVE_BAYES])[models.NAIVE_BAYES]
    models.TextScorer(model, inputs.lexicon(spark, data_dir)).save(spark, model_path)
    return model_path


def _predict_holdout(
    spark: SparkSession,
    data_dir: str,
    model_name: str,
    prefix: str,
    score_fn: Callable[[Column], Column],
) -> DataFrame:
    texts_df = materialize_split_texts(spark, data_dir)
    model = models.fit_models(only(texts_df, TRAIN), [model_name])[model_name]
    scored_df = model.score(only(texts_df, VALIDATION, TEST))
    return scored_df.select(
        "row_no",
        "data_split",
        "sentiment_label",
        scores.argmax_label(scored_df.class_scores).alias("prediction"),
        *scores.per_label_columns(score_fn(scored_df.class_scores), prefix),
    )


def _train_project(spark: SparkSession, data_dir: str) -> Project:
    project = inputs.project(spark, data_dir)
    preprocess(project)
    sentiment.train_baselines(project)
    return project


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes and return each class's log prior and per-term log likelihoods."""
    return describe_naive_bayes(
        *models.read_model_tables(spark, save_naive_bayes(spark, data_dir))
    )


def naive_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return naive Bayes predictions and class probabilities for the holdout reviews."""
    return _predict_holdout(spark, data_dir, models.NAIVE_BAYES, "p", scores.softmax)


def logreg_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions and probabilities from class-balanced logistic regression."""
    return _predict_holdout(
        spark, data_dir, models.LOGISTIC_REGRESSION, "p", scores.softmax
    )


def svm_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions and margins from a class-balanced linear SVM."""
    return _predict_holdout(
        spark, data_dir, models.LINEAR_SVM, "margin", lambda margins: margins
    )


def train_sentiment_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the splits, train and save all three classifiers, and return their metrics."""
    return sentiment.read_baseline_metrics(_train_project(spark, data_dir))


def score_sentiment_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifiers, then score every request with the best model."""
    requests_df = read_table(spark, data_dir, "sentiment_requests")
    return sentiment.score_requests(_train_project(spark, data_dir), requests_df)
