"""Schemas for the input tables and the tables written by the jobs."""

REVIEW_EXPORT = (
    "row_no bigint, title string, user_id string, review_score string, review_text string,"
    " review_summary string, review_time string"
)
REVIEW_UPLOADS = (
    "upload_id bigint, file_name string, uploaded_at timestamp, csv_text string"
)
BOOK_CATALOG = "title string, description string, authors string, categories string, ratings_count double"
STOP_WORDS = "stop_word string"
LEMMA_FORMS = "word_form string, lemma string"
SENTIMENT_REQUESTS = "request_id bigint, requested_at timestamp, review_text string"
PUBLISHED_LISTS = "user_id string, list_rank int, item_id string"
LOOKUP_REQUESTS = "lookup_id bigint, requested_at timestamp, user_id string, top_n int"
CLASSIFIER_SCORES = (
    "score_id bigint, evaluation_id bigint, model_name string, data_split string,"
    " true_label int, class_scores array<double>"
)
TRAINING_RUNS = (
    "run_id bigint, experiment_id bigint, training_mode string, run_status string,"
    " worker_submit boolean, started_at timestamp, finished_at timestamp,"
    " total_duration_sec double,"
    " stages array<struct<stage_name: string, duration_sec: double, peak_memory_mb: double>>,"
    " sentiment struct<model_name: string, validation_f1: double, test_f1: double,"
    " test_accuracy: double>,"
    " recommender struct<rmse: double, mae: double, precision_at_5: double, recall_at_5: double,"
    " ndcg_at_10: double>,"
    " error_text string"
)
REPORT_FILES = (
    "report_id bigint, experiment_id bigint, report_kind string, written_at timestamp,"
    " json_text string"
)
MODEL_REGISTRY = (
    "entry_id bigint, experiment_id bigint, model_name string, model_task string,"
    " model_version string, trained_at_utc string, dataset_path string, model_path string,"
    " metrics_json string, hyperparameters_json string"
)

INPUT_TABLES = {
    "book_reviews": REVIEW_EXPORT,
    "review_uploads": REVIEW_UPLOADS,
    "book_catalog": BOOK_CATALOG,
    "stop_words": STOP_WORDS,
    "lemma_forms": LEMMA_FORMS,
    "sentiment_requests": SENTIMENT_REQUESTS,
    "published_lists": PUBLISHED_LISTS,
    "lookup_requests": LOOKUP_REQUESTS,
    "classifier_scores": CLASSIFIER_SCORES,
    "training_runs": TRAINING_RUNS,
    "report_files": REPORT_FILES,
    "model_registry": MODEL_REGISTRY,
}

# Maps review CSV headers to canonical column names.
REQUIRED_CSV_COLUMNS = {
    "Title": "item_id",
    "User_id": "user_id",
    "review/score": "rating",
    "review/text": "review_text",
}
OPTIONAL_CSV_COLUMNS = {"review/summary": "summary", "review/time": "review_time"}
REVIEW_CSV_COLUMNS = REQUIRED_CSV_COLUMNS | OPTIONAL_CSV_COLUMNS

# Maps book metadata CSV headers to catalog column names.
CATALOG_CSV_COLUMNS = {
    "Title": "title",
    "description": "description",
    "authors": "authors",
    "categories": "categories",
    "ratingsCount": "ratings_count",
}

_LABELLED_REVIEW_FIELDS = (
    "item_id string, user_id string, rating float, review_text string, summary string,"
    " review_time string, sentiment_label int, sentiment_text string"
)
CLEANED_REVIEWS = f"row_no bigint, {_LABELLED_REVIEW_FIELDS}, review_text_clean string"
CLEANED_UPLOADS = f"file_name string, upload_id bigint, {_LABELLED_REVIEW_FIELDS}, review_text_clean string"
PROCESSED_REVIEWS = (
    f"row_no bigint, {_LABELLED_REVIEW_FIELDS}, review_text_processed string"
)
TRAINING_SET = (
    "row_no bigint, item_id string, user_id string, rating float, sentiment_label int,"
    " review_text_processed string, data_split string"
)
BASIC_STATS = "metric string, value double"
RECOMMENDATIONS = (
    f"{PUBLISHED_LISTS}, final_score double, collaborative_score double, sentiment_score double,"
    " popularity_score double, content_score double"
)
