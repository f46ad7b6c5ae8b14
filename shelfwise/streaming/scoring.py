"""Streaming sentiment scoring of incoming requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwise.models.sentiment import TextScorer
from shelfwise.sources.stores import AppendOnlyTable
from shelfwise.streaming.common import start, table_folder

_PREDICTIONS_SCHEMA = "request_id bigint, sentiment string, p_negative double, p_neutral double, p_positive double"


def _open_predictions_table(spark: SparkSession, folder: str) -> AppendOnlyTable:
    return AppendOnlyTable(
        spark, table_folder(folder), _PREDICTIONS_SCHEMA, key="request_id"
    )


def start_scoring(
    requests: DataFrame, model_path: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Score each request_id once with a saved model, even if it arrives late or is duplicated.

    Requests are deduplicated against the predictions table, avoiding unbounded streaming state.
    """
    scorer = TextScorer.load(requests.sparkSession, model_path)

    def score_requests(new_requests: DataFrame) -> DataFrame:
        return scorer.answer(new_requests, decimals=None).drop("confidence")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        _open_predictions_table(batch_df.sparkSession, folder).append(
            batch_df, score_requests
        )

    texts = requests.select("request_id", "review_text")
    return start(texts.writeStream.foreachBatch(process_batch), folder, interval)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read all committed predictions."""
    return _open_predictions_table(spark, folder).read()
