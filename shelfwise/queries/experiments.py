"""End-to-end training runs and experiment history reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.cluster import new_scratch_path
from shelfwise.operators import reports, runs
from shelfwise.plans import history, reporting, training
from shelfwise.plans.steps import run_step
from shelfwise.queries import inputs
from shelfwise.sources.tables import read_table


def _read_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs")


def _split_into_two_batches(df: DataFrame, key: str) -> list[DataFrame]:
    """Split rows by key hash into an initial load and an incremental load."""
    is_initial_batch = F.xxhash64(key) < 0
    return [df.filter(is_initial_batch), df.filter(~is_initial_batch)]


def run_all_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, preprocess and report without training, then return which artifacts exist."""
    project = inputs.project(spark, data_dir)
    run_step(project, "all")
    return reporting.artifact_status(project)


def full_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, split, train all models and report in 'with_worker' mode; return the run summary."""
    project = inputs.project(spark, data_dir)
    training.run_training(project, runs.WITH_WORKER, allow_training=True)
    return training.read_latest_run(project, runs.WITH_WORKER)


def compare_training_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train in both modes and return the differences in duration and model quality."""
    project = inputs.project(spark, data_dir)
    training.compare_modes(project, allow_training=True)
    return training.read_comparison(project)


def run_report_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train in both modes and return the final report snapshot stored in each run summary."""
    project = inputs.project(spark, data_dir)
    training.compare_modes(project, allow_training=True)
    return training.read_report_snapshots(project)


def final_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one report per past experiment and return each report's key metrics."""
    table_names = ("report_files", "training_runs", "model_registry")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    return reporting.write_experiment_reports(
        *tables, new_scratch_path(spark, "reports")
    )


def append_model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all input entries to a new model registry and return its contents."""
    registry = history.model_registry(spark, new_scratch_path(spark, "registry"))
    for batch in _split_into_two_batches(
        read_table(spark, data_dir, "model_registry"), "entry_id"
    ):
        registry.append(batch)
    return reports.registry_listing(registry.read())


def track_model_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each registered model's parameters and metrics to a tracking table and return it."""
    entries = read_table(spark, data_dir, "model_registry")
    return history.track_models(entries, new_scratch_path(spark, "tracking"))


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert runs into a table of the latest successful run per experiment and mode; return it."""
    table = history.latest_run_table(spark, new_scratch_path(spark, "runs"))
    for batch in _split_into_two_batches(
        _read_training_runs(spark, data_dir), "run_id"
    ):
        table.upsert(batch)
    timing_columns = ("started_at", "finished_at", "total_duration_sec")
    return table.read().select(
        "experiment_id", "training_mode", "run_id", *timing_columns
    )


def baseline_metric_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each experiment's classifier metrics JSON into one row per model."""
    return reports.baseline_metric_table(read_table(spark, data_dir, "report_files"))


def transformer_metric_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each experiment's transformer metrics JSON into a row comparable to the baselines."""
    return reports.transformer_metric_table(read_table(spark, data_dir, "report_files"))


def recommender_metric_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each experiment's recommender metrics JSON into one row per metric and cutoff."""
    return reports.recommender_metric_table(read_table(spark, data_dir, "report_files"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed stage count, total stage duration and peak memory of each run."""
    return runs.run_summary(_read_training_runs(spark, data_dir))


def mode_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute absolute and percentage deltas between the two modes per experiment and metric."""
    return runs.mode_deltas(_read_training_runs(spark, data_dir))


def mode_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and consistency of per-metric deltas between modes across experiments."""
    return runs.mode_benchmark(_read_training_runs(spark, data_dir))


def comparison_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's mode comparison status: success, partial success or failure."""
    return runs.comparison_status(_read_training_runs(spark, data_dir))


def failed_mode_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest error for each experiment and mode with no successful run."""
    return runs.failed_mode_errors(_read_training_runs(spark, data_dir))


def mode_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's KPIs for both training modes."""
    return runs.mode_kpis(_read_training_runs(spark, data_dir))


def stage_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stages of each mode's latest successful run by duration, slowest first."""
    return runs.stage_timings(_read_training_runs(spark, data_dir))
