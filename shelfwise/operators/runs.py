"""Reports built from training run records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.common import (
    explode_structs,
    is_finite,
    record,
    total,
    zero_if_missing,
)
from shelfwise.ordering import first_per_group, with_global_row_number

WITHOUT_WORKER, WITH_WORKER = MODES = ("without_worker", "with_worker")
SUCCESS = "success"
PARTIAL_SUCCESS = "partial_success"
FAILED = "failed"
NO_VALUE = "\N{EM DASH}"

_SENTIMENT_METRICS = ("validation_f1", "test_f1", "test_accuracy")
_RECOMMENDER_METRICS = ("rmse", "mae", "precision_at_5", "recall_at_5", "ndcg_at_10")


def _clean_stages(stages: Column) -> Column:
    """Drop nulls from a run's stage array and fill missing metrics with 0."""
    return F.transform(
        F.coalesce(F.array_compact(stages), F.array()),
        lambda stage: record(
            stage_name=stage.stage_name,
            duration_sec=zero_if_missing(stage.duration_sec),
            peak_memory_mb=zero_if_missing(stage.peak_memory_mb),
        ),
    )


def _peak_memory(stages: Column) -> Column:
    return zero_if_missing(F.array_max(stages.peak_memory_mb))


def _succeeded_in_mode(mode: str) -> Column:
    return (F.col("training_mode") == mode) & (F.col("run_status") == SUCCESS)


def run_summary(runs: DataFrame) -> DataFrame:
    """Return the completed stage count, total stage duration and peak memory for each run."""
    stages = F.col("stages")
    stage_seconds = F.aggregate(
        stages, F.lit(0.0), lambda acc, stage: acc + stage.duration_sec
    )
    summaries = runs.withColumn("stages", _clean_stages(stages)).select(
        "run_id",
        "experiment_id",
        "training_mode",
        "run_status",
        F.size(stages).alias("stage_count"),
        stage_seconds.alias("stage_seconds"),
        _peak_memory(stages).alias("peak_memory_mb"),
    )
    return summaries.distinct()


def latest_successful_runs(runs: DataFrame) -> DataFrame:
    """Return the full record of the latest successful run for each experiment and mode."""
    successful = runs.filter(
        F.col("training_mode").isin(*MODES) & (F.col("run_status") == SUCCESS)
    )
    newest_first = [F.desc_nulls_last("finished_at"), F.desc("run_id")]
    return first_per_group(successful, ["experiment_id", "training_mode"], newest_first)


def _metric_columns() -> dict[str, Column]:
    metrics = {
        "total_duration_sec": F.col("total_duration_sec"),
        "peak_memory_mb": F.array_max("stages.peak_memory_mb"),
    }
    metrics |= {name: F.col(f"sentiment.{name}") for name in _SENTIMENT_METRICS}
    metrics |= {name: F.col(f"recommender.{name}") for name in _RECOMMENDER_METRICS}
    return metrics


def _pivot_by_mode(runs: DataFrame) -> DataFrame:
    """Pivot to one row per experiment with a struct per mode: its latest successful run or null."""
    run = record(
        worker_submit=F.col("worker_submit"),
        best_model=F.col("sentiment.model_name"),
        **_metric_columns(),
    )
    recency = F.struct("finished_at", "run_id")
    latest = [
        F.max_by("run", F.when(_succeeded_in_mode(mode), recency)).alias(mode)
        for mode in MODES
    ]
    return runs.withColumn("run", run).groupBy("experiment_id").agg(*latest)


def mode_kpis(runs: DataFrame) -> DataFrame:
    """Return KPIs per experiment for both modes. A mode with no successful run shows as 'error'."""
    mode_rows = explode_structs(
        record(training_mode=mode, run=F.col(mode)) for mode in MODES
    )
    run = F.col("run")

    def metrics_or_zero(*names: str) -> list[Column]:
        return [zero_if_missing(run[name]).alias(name) for name in names]

    return (
        _pivot_by_mode(runs.withColumn("stages", _clean_stages(F.col("stages"))))
        .select("experiment_id", mode_rows)
        .select(
            "experiment_id",
            "training_mode",
            F.when(run.isNull(), "error").otherwise(SUCCESS).alias("run_status"),
            F.coalesce(run.worker_submit, F.lit(False)).alias("worker_submit"),
            *metrics_or_zero("total_duration_sec", "peak_memory_mb"),
            F.coalesce(run.best_model, F.lit(NO_VALUE)).alias("best_model"),
            *metrics_or_zero(*_SENTIMENT_METRICS, *_RECOMMENDER_METRICS),
        )
    )


def _compared_metrics() -> list[str]:
    return [name for name in _metric_columns() if name != "validation_f1"]


def _paired_metrics(runs: DataFrame) -> DataFrame:
    """Return both modes' values per experiment and metric, where both modes succeeded."""
    metric_rows = explode_structs(
        record(metric=name, **{mode: F.col(f"{mode}.{name}") for mode in MODES})
        for name in _compared_metrics()
    )
    return (
        _pivot_by_mode(runs)
        .dropna(subset=list(MODES))
        .select("experiment_id", metric_rows)
    )


def mode_deltas(runs: DataFrame) -> DataFrame:
    """Compute per-metric deltas (with_worker minus without_worker) where both modes succeeded."""
    delta = F.col(WITH_WORKER) - F.col(WITHOUT_WORKER)
    return (
        _paired_metrics(runs.withColumn("stages", _clean_stages(F.col("stages"))))
        .fillna(0.0, list(MODES))
        .withColumns(
            {"delta": delta, "delta_pct": F.try_divide(100 * delta, WITHOUT_WORKER)}
        )
    )


def mode_benchmark(runs: DataFrame) -> DataFrame:
    """Summarize each metric's deltas across all experiments with finite values for both modes.

    The exact median uses a range-partitioned ranking, so no task has to hold all of a metric's deltas.
    """
    finite_stages = F.filter("stages", lambda stage: is_finite(stage.peak_memory_mb))
    baseline, variant, delta, rank = map(F.col, (*MODES, "delta", "place"))
    pairs = _paired_metrics(runs.withColumn("stages", finite_stages))
    deltas = pairs.filter(is_finite(baseline) & is_finite(variant)).withColumn(
        "delta", variant - baseline
    )
    ranked = with_global_row_number(
        deltas, ["metric", "delta", "experiment_id"], "place"
    )

    stats = ranked.groupBy("metric").agg(
        F.count("*").alias("experiments"),
        *(F.avg(name).alias(f"mean_{name}") for name in (*MODES, "delta")),
        F.stddev_samp(delta).alias("std_delta"),
        F.count_if(delta < 0).alias("with_worker_lower"),
        F.count_if(delta > 0).alias("with_worker_higher"),
    )
    rank_bound_sums = ranked.groupBy("metric").agg(
        (F.min(rank) + F.max(rank)).alias("ends")
    )
    medians = (
        ranked.join(F.broadcast(rank_bound_sums), "metric")
        .filter(F.abs(2 * rank - F.col("ends")) <= 1)
        .groupBy("metric")
        .agg(F.avg(delta).alias("median_delta"))
    )
    metrics = runs.sparkSession.range(1).select(F.explode(F.lit(_compared_metrics())))
    cols_to_round = (
        *(f"mean_{name}" for name in (*MODES, "delta")),
        "median_delta",
        "std_delta",
    )
    return (
        metrics.toDF("metric")
        .join(stats.join(medians, "metric"), "metric", "left")
        .fillna(0, ["experiments", "with_worker_lower", "with_worker_higher"])
        .select(
            "metric",
            "experiments",
            *(F.round(name, 9).alias(name) for name in cols_to_round),
            "with_worker_lower",
            "with_worker_higher",
        )
    )


def comparison_status(runs: DataFrame) -> DataFrame:
    """Classify experiments as success (both modes), partial (one succeeded, one failed) or failed."""
    num_succeeded = total(
        F.bool_or(_succeeded_in_mode(mode)).cast("int") for mode in MODES
    )
    num_attempted = total(
        F.bool_or(F.col("training_mode") == mode).cast("int") for mode in MODES
    )
    status = (
        F.when(num_succeeded == len(MODES), SUCCESS)
        .when((num_succeeded > 0) & (num_attempted > num_succeeded), PARTIAL_SUCCESS)
        .otherwise(FAILED)
    )
    return (
        runs.filter(F.col("training_mode").isin(*MODES))
        .groupBy("experiment_id")
        .agg(
            num_succeeded.alias("succeeded_modes"),
            (num_attempted - num_succeeded).alias("failed_modes"),
            status.alias("overall_status"),
        )
    )


def failed_mode_errors(runs: DataFrame) -> DataFrame:
    """Return the attempt count and latest error for each attempted mode that never succeeded."""
    latest = F.max_by(
        F.struct("run_id", "error_text"), F.struct("started_at", "run_id")
    )
    mode_stats = (
        runs.filter(F.col("training_mode").isin(*MODES))
        .groupBy("experiment_id", "training_mode")
        .agg(
            F.bool_or(F.col("run_status") == SUCCESS).alias("succeeded"),
            F.count_distinct("run_id").alias("attempts"),
            latest.alias("latest"),
        )
    )
    failed = mode_stats.filter(~mode_stats.succeeded)
    return failed.select("experiment_id", "training_mode", "attempts", "latest.*")


def stage_timings(runs: DataFrame) -> DataFrame:
    """Rank the stages of each mode's latest successful run by descending duration."""
    sortable = F.transform(
        _clean_stages(F.col("stages")),
        lambda stage, index: record(
            order=0 - stage.duration_sec, place=index, stage=stage
        ),
    )
    slowest_first = F.posexplode(F.sort_array(sortable).stage).alias("place", "stage")
    key_cols = ["experiment_id", "training_mode"]
    stages = latest_successful_runs(runs).select(*key_cols, slowest_first)
    return stages.select(
        *key_cols, (stages.place + 1).alias("duration_rank"), "stage.*"
    )
