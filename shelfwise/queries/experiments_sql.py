"""DuckDB reference SQL for the experiment history reports."""


def _zero_if_missing_sql(expr: str) -> str:
    return f"coalesce(if(isnan({expr}), 0, {expr}), 0)"


def _json_number_sql(json_expr: str, path: str) -> str:
    return f"""
    if(json_type({json_expr}, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
       TRY_CAST(json_extract({json_expr}, '{path}') AS DOUBLE), NULL)
    """


def _classifier_metrics_sql(json_expr: str) -> str:
    return f"""
    coalesce({_json_number_sql(json_expr, "$.validation.accuracy")}, 0) AS validation_accuracy,
    coalesce({_json_number_sql(json_expr, "$.validation.f1_weighted")}, 0) AS validation_f1,
    coalesce({_json_number_sql(json_expr, "$.test.accuracy")}, 0) AS test_accuracy,
    coalesce({_json_number_sql(json_expr, "$.test.f1_weighted")}, 0) AS test_f1,
    coalesce({_json_number_sql(json_expr, "$.test.precision_weighted")}, 0) AS test_precision,
    coalesce({_json_number_sql(json_expr, "$.test.recall_weighted")}, 0) AS test_recall
    """


def _latest_reports_sql(report_kind: str) -> str:
    return f"""
    SELECT experiment_id, if(json_valid(json_text), json_text, NULL) AS document
    FROM report_files
    WHERE report_kind = '{report_kind}'
    QUALIFY row_number() OVER (
        PARTITION BY experiment_id ORDER BY written_at DESC, report_id DESC) = 1
    """


_STAGES = "list_filter(coalesce(stages, []), lambda stage: stage IS NOT NULL)"
_PEAK_MEMORY = f"""
coalesce(list_max(list_transform({_STAGES}, lambda s: {_zero_if_missing_sql("s.peak_memory_mb")})), 0)
"""

_LATEST_SUCCESSFUL_RUNS = """
FROM training_runs
WHERE run_status = 'success' AND training_mode IN ('without_worker', 'with_worker')
QUALIFY row_number() OVER (
    PARTITION BY experiment_id, training_mode
    ORDER BY finished_at DESC NULLS LAST, run_id DESC) = 1
"""

LATEST_RUNS = f"""
SELECT experiment_id, training_mode, run_id, started_at, finished_at, total_duration_sec
FROM ({_LATEST_SUCCESSFUL_RUNS})
"""

APPEND_MODEL_REGISTRY = """
SELECT DISTINCT entry_id, experiment_id, coalesce(model_name, '—') AS model_name,
       coalesce(model_task, '—') AS model_task, coalesce(model_version, '—') AS model_version,
       coalesce(trained_at_utc[1:19], '—') AS trained_at
FROM model_registry
"""

RUN_SUMMARY = f"""
SELECT DISTINCT run_id, experiment_id, training_mode, run_status,
       CAST(len({_STAGES}) AS INT) AS stage_count,
       coalesce(list_sum(list_transform({_STAGES}, lambda s: {_zero_if_missing_sql("s.duration_sec")})), 0)
           AS stage_seconds,
       {_PEAK_MEMORY} AS peak_memory_mb
FROM training_runs
"""

COMPARISON_STATUS = """
SELECT experiment_id, CAST(count(*) FILTER (succeeded) AS INT) AS succeeded_modes,
       CAST(count(*) FILTER (NOT succeeded) AS INT) AS failed_modes,
       CASE WHEN succeeded_modes = 2 THEN 'success'
            WHEN succeeded_modes = 1 AND failed_modes = 1 THEN 'partial_success'
            ELSE 'failed' END AS overall_status
FROM (
    SELECT experiment_id, bool_or(run_status = 'success') AS succeeded
    FROM training_runs
    WHERE training_mode IN ('without_worker', 'with_worker')
    GROUP BY experiment_id, training_mode)
GROUP BY experiment_id
"""

FAILED_MODE_ERRORS = """
SELECT experiment_id, training_mode, count(*) OVER attempts AS attempts, run_id, error_text
FROM (SELECT DISTINCT * FROM training_runs)
WHERE training_mode IN ('without_worker', 'with_worker')
WINDOW attempts AS (PARTITION BY experiment_id, training_mode)
QUALIFY NOT bool_or(run_status = 'success') OVER attempts
    AND row_number() OVER (attempts ORDER BY started_at DESC, run_id DESC) = 1
"""

MODE_KPIS = f"""
SELECT experiment_id, training_mode, coalesce(run_status, 'error') AS run_status,
       coalesce(worker_submit, false) AS worker_submit,
       {_zero_if_missing_sql("total_duration_sec")} AS total_duration_sec,
       {_PEAK_MEMORY} AS peak_memory_mb,
       coalesce(sentiment.model_name, '—') AS best_model,
       {_zero_if_missing_sql("sentiment.validation_f1")} AS validation_f1,
       {_zero_if_missing_sql("sentiment.test_f1")} AS test_f1,
       {_zero_if_missing_sql("sentiment.test_accuracy")} AS test_accuracy,
       {_zero_if_missing_sql("recommender.rmse")} AS rmse,
       {_zero_if_missing_sql("recommender.mae")} AS mae,
       {_zero_if_missing_sql("recommender.precision_at_5")} AS precision_at_5,
       {_zero_if_missing_sql("recommender.recall_at_5")} AS recall_at_5,
       {_zero_if_missing_sql("recommender.ndcg_at_10")} AS ndcg_at_10
FROM (
    SELECT experiment_id, unnest(['without_worker', 'with_worker']) AS training_mode
    FROM (SELECT DISTINCT experiment_id FROM training_runs))
LEFT JOIN ({_LATEST_SUCCESSFUL_RUNS}) USING (experiment_id, training_mode)
"""

MODE_DELTAS = f"""
SELECT experiment_id, metric,
       max(figure) FILTER (training_mode = 'without_worker') AS without_worker,
       max(figure) FILTER (training_mode = 'with_worker') AS with_worker,
       with_worker - without_worker AS delta, 100 * delta / nullif(without_worker, 0) AS delta_pct
FROM (
    UNPIVOT (FROM ({MODE_KPIS}) WHERE run_status = 'success')
    ON total_duration_sec, peak_memory_mb, test_f1, test_accuracy, rmse, mae, precision_at_5,
       recall_at_5, ndcg_at_10
    INTO NAME metric VALUE figure)
GROUP BY experiment_id, metric
HAVING count(*) = 2
"""

MODE_BENCHMARK = f"""
WITH figures AS (
    UNPIVOT (
        SELECT experiment_id, training_mode, total_duration_sec,
               list_max([s.peak_memory_mb FOR s IN stages IF isfinite(s.peak_memory_mb)])
                   AS peak_memory_mb,
               sentiment.test_f1, sentiment.test_accuracy, unnest(recommender)
        FROM ({_LATEST_SUCCESSFUL_RUNS}))
    ON COLUMNS(* EXCLUDE (experiment_id, training_mode)) INTO NAME metric VALUE figure),
pairs AS (
    SELECT metric, max(figure) FILTER (training_mode = 'without_worker') AS base,
           max(figure) FILTER (training_mode = 'with_worker') AS other, other - base AS delta
    FROM figures
    WHERE isfinite(figure)
    GROUP BY experiment_id, metric
    HAVING count(*) = 2)
SELECT metric, count(delta) AS experiments, round(avg(base), 9) AS mean_without_worker,
       round(avg(other), 9) AS mean_with_worker, round(avg(delta), 9) AS mean_delta,
       round(median(delta), 9) AS median_delta, round(stddev_samp(delta), 9) AS std_delta,
       count(*) FILTER (delta < 0) AS with_worker_lower,
       count(*) FILTER (delta > 0) AS with_worker_higher
FROM unnest(['total_duration_sec', 'peak_memory_mb', 'test_f1', 'test_accuracy', 'rmse', 'mae',
             'precision_at_5', 'recall_at_5', 'ndcg_at_10']) AS names(metric)
LEFT JOIN pairs USING (metric)
GROUP BY metric
"""

STAGE_TIMINGS = f"""
SELECT experiment_id, training_mode,
       CAST(row_number() OVER (
           PARTITION BY experiment_id, training_mode
           ORDER BY {_zero_if_missing_sql("stage.duration_sec")} DESC, place) AS INT) AS duration_rank,
       stage.stage_name AS stage_name, {_zero_if_missing_sql("stage.duration_sec")} AS duration_sec,
       {_zero_if_missing_sql("stage.peak_memory_mb")} AS peak_memory_mb
FROM (
    SELECT *, unnest(stages) AS stage, generate_subscripts(stages, 1) AS place
    FROM ({_LATEST_SUCCESSFUL_RUNS}))
WHERE stage IS NOT NULL
"""

BASELINE_METRIC_TABLE = f"""
SELECT experiment_id, model.key AS model_name,
       {_classifier_metrics_sql("model.value")},
       coalesce(json_extract_string(document, '$.best_model') = model.key, false) AS is_best
FROM (
    SELECT *, unnest(map_entries(
        TRY_CAST(json_extract(document, '$.metrics') AS MAP(VARCHAR, JSON)))) AS model
    FROM ({_latest_reports_sql("sentiment_baseline")}))
"""

TRANSFORMER_METRIC_TABLE = f"""
SELECT experiment_id, json_extract_string(document, '$.model_name') AS model_name,
       json_extract_string(document, '$.device') AS device, {_classifier_metrics_sql("document")}
FROM ({_latest_reports_sql("sentiment_transformer")})
WHERE json_type(document) = 'OBJECT'
"""

RECOMMENDER_METRIC_TABLE = f"""
WITH metrics AS (
    SELECT *, unnest(['precision_at_k', 'recall_at_k', 'ndcg_at_k', 'coverage_at_k',
                      'diversity_at_k']) AS metric
    FROM ({_latest_reports_sql("recommender")})),
entries AS (
    SELECT *, unnest(map_entries(
        TRY_CAST(json_extract(document, '$.' || metric) AS MAP(VARCHAR, JSON)))) AS entry
    FROM metrics)
SELECT experiment_id, metric, TRY_CAST(entry.key AS INT) AS k,
       {_json_number_sql("entry.value", "$")} AS value
FROM entries
WHERE regexp_full_match(entry.key, '[+-]?[0-9]+') AND k IS NOT NULL AND value IS NOT NULL
"""

FINAL_REPORT = f"""
SELECT experiment_id, json_extract_string(baseline.document, '$.best_model') AS best_model,
       {_json_number_sql("baseline.document", "$.best_validation_f1_weighted")} AS best_validation_f1,
       {_json_number_sql("transformer.document", "$.test.f1_weighted")} AS transformer_test_f1,
       {_json_number_sql("recommender.document", "$.rmse")} AS recommender_rmse,
       {_json_number_sql("recommender.document", "$.ndcg_at_k.10")} AS recommender_ndcg_at_10,
       overall_status, coalesce(entries, 0) AS registered_models
FROM (
    SELECT experiment_id FROM report_files
    UNION SELECT experiment_id FROM training_runs
    UNION SELECT experiment_id FROM model_registry)
LEFT JOIN ({_latest_reports_sql("sentiment_baseline")}) AS baseline USING (experiment_id)
LEFT JOIN ({_latest_reports_sql("sentiment_transformer")}) AS transformer USING (experiment_id)
LEFT JOIN ({_latest_reports_sql("recommender")}) AS recommender USING (experiment_id)
LEFT JOIN ({COMPARISON_STATUS}) USING (experiment_id)
LEFT JOIN (
    SELECT experiment_id, count(DISTINCT entry_id) AS entries FROM model_registry GROUP BY ALL
) USING (experiment_id)
"""
