from datetime import datetime

import pytest

from shelfwise.models.sentiment import NAIVE_BAYES, TEXT_COLUMN, TextScorer, fit_models
from shelfwise.operators import popularity, validation
from shelfwise.operators.lexicon import WORD_RULES_SCHEMA, Lexicon
from shelfwise.sources import schemas
from shelfwise.sources.tables import read_stream
from shelfwise.streaming import reviews, scoring, uploads
from tests.support import (
    RAW_REVIEWS_SCHEMA,
    assert_rows_equal,
    list_scratch_tables,
    corrupt_parquet_files,
)

REVIEW_BATCHES = [
    [
        (5, "A", "u", "5", "Great <b>book</b>", None, "9"),
        (6, "B", "u", "x", "Invalid", "", "9"),
    ],
    [
        (1, " A", "v", "1", "Late and dull", "s", None),
        (2, "B", "v", "3", "Just okay", "s", "-1"),
    ],
    [(7, None, "w", "4", "Nothing valid here", None, "9")],
    [(8, "C", "u", "5", "Great <b>book</b>", None, "9")],
]


def run_batches_with_replay(spark, tmp_path, schema, batches, start_query):
    """Restart the query for each batch, deleting its commit to simulate replay after a crash."""
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    for batch_id, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(
            str(input_dir)
        )
        start_query(
            read_stream(spark, str(input_dir), schema), str(job_dir)
        ).awaitTermination()
        for commit_file in (str(batch_id), f".{batch_id}.crc"):
            (job_dir / "checkpoint" / "commits" / commit_file).unlink()
    start_query(
        read_stream(spark, str(input_dir), schema), str(job_dir)
    ).awaitTermination()
    return str(job_dir)


@pytest.fixture
def all_reviews(spark):
    return validation.validate_reviews(
        spark.createDataFrame(sum(REVIEW_BATCHES, []), RAW_REVIEWS_SCHEMA)
    )


def test_cleaning_writes_each_valid_review_exactly_once(spark, tmp_path, all_reviews):
    job_dir = run_batches_with_replay(
        spark, tmp_path, RAW_REVIEWS_SCHEMA, REVIEW_BATCHES, reviews.start_cleaning
    )
    assert_rows_equal(
        reviews.read_cleaned(spark, job_dir), validation.with_clean_text(all_reviews)
    )


def test_streaming_item_scores_match_batch_scores(spark, tmp_path, all_reviews):
    job_dir = run_batches_with_replay(
        spark, tmp_path, RAW_REVIEWS_SCHEMA, REVIEW_BATCHES, reviews.start_item_totals
    )
    scratch_tables_before = list_scratch_tables(spark)
    scores_df = reviews.read_item_scores(spark, job_dir)

    assert list_scratch_tables(spark) == scratch_tables_before
    assert_rows_equal(
        scores_df,
        popularity.item_scores(popularity.item_totals(all_reviews))[scores_df.columns],
    )


def make_upload_row(upload_id, file_name, day, *ratings):
    records = "".join(f"B,u,{rating},Upload {upload_id}\n" for rating in ratings)
    csv_text = (
        f"Title,User_id,review/score,review/text\n{records}" if ratings else "no,header"
    )
    return (upload_id, file_name, datetime(2025, 1, day), csv_text)


def test_upload_batch_does_not_scan_stored_reviews(spark, tmp_path):
    def start_refresh_with_corrupt_table(stream_df, job_dir):
        corrupt_parquet_files(f"{job_dir}/table")
        return uploads.start_refresh(stream_df, job_dir)

    batches = [[make_upload_row(1, "file", 5, 1)], [make_upload_row(2, "file", 6, 5)]]
    run_batches_with_replay(
        spark,
        tmp_path,
        schemas.REVIEW_UPLOADS,
        batches,
        start_refresh_with_corrupt_table,
    )

    assert len(list(tmp_path.glob("job/table/load-*/_SUCCESS"))) == 2


@pytest.mark.parametrize("merge_every", [64, 2])
def test_only_newer_uploads_replace_stored_reviews(
    spark, tmp_path, monkeypatch, merge_every
):
    monkeypatch.setattr(uploads, "_MERGE_EVERY", merge_every)
    batches = [
        [
            make_upload_row(1, "kept", 5, 1, 3),
            make_upload_row(2, "changed", 5, 1),
            make_upload_row(3, "emptied", 5, 5),
        ],
        [
            make_upload_row(9, "kept", 4, 5),
            make_upload_row(5, "changed", 5, 5, 5),
            make_upload_row(4, "changed", 5, 3),
        ],
        [make_upload_row(6, "emptied", 6), make_upload_row(5, "changed", 5, 5, 5)],
    ]
    job_dir = run_batches_with_replay(
        spark, tmp_path, schemas.REVIEW_UPLOADS, batches, uploads.start_refresh
    )

    assert_rows_equal(
        uploads.read_file_summary(spark, job_dir),
        [
            ("kept", 1, 2, 1, 1, 0),
            ("changed", 5, 2, 0, 0, 2),
            ("emptied", 6, 0, 0, 0, 0),
        ],
    )
    stored_df = uploads.read_reviews(spark, job_dir).select("review_text")
    assert_rows_equal(stored_df, [("Upload 1",), ("Upload 5",)] * 2)


def test_each_request_is_scored_exactly_once(spark, tmp_path):
    train_rows = [
        (2, "great book"),
        (2, "great plot"),
        (0, "dull book"),
        (0, "dull"),
        (2, ""),
    ]
    train_df = spark.createDataFrame(
        train_rows, f"sentiment_label int, {TEXT_COLUMN} string"
    )
    lexicon = Lexicon(
        spark.createDataFrame([("the", ""), ("tedious", "dull")], WORD_RULES_SCHEMA)
    )
    scorer = TextScorer(fit_models(train_df, [NAIVE_BAYES])[NAIVE_BAYES], lexicon)
    scorer.save(spark, f"{tmp_path}/model")
    first_request, second_request, late_request = (
        (request_id, datetime(2025, 1, request_id), text)
        for request_id, text in ((7, "The GREAT one"), (8, None), (1, "so tedious"))
    )

    def start_query(requests_df, job_dir):
        return scoring.start_scoring(requests_df, f"{tmp_path}/model", job_dir)

    batches = [
        [first_request, first_request, second_request],
        [late_request, first_request],
    ]
    job_dir = run_batches_with_replay(
        spark, tmp_path, schemas.SENTIMENT_REQUESTS, batches, start_query
    )
    predictions_df = scoring.read_predictions(spark, job_dir)

    requests_df = spark.createDataFrame(
        [first_request, second_request, late_request], schemas.SENTIMENT_REQUESTS
    )
    assert_rows_equal(
        predictions_df, scorer.answer(requests_df, decimals=None).drop("confidence")
    )
    assert_rows_equal(
        predictions_df.filter("request_id = 8"), [(8, "Positive", 0.4, 0, 0.6)]
    )
    assert predictions_df.filter("request_id = 1").first().sentiment == "Negative"
