import json
from datetime import datetime

import pytest

from shelfwise.operators import runs
from shelfwise.sources import schemas
from tests.support import assert_rows_equal

NAN = float("nan")
WITH, WITHOUT = "with_worker", "without_worker"


def make_timestamp(day):
    return day and datetime(2025, 1, day)


def run(
    run_id, experiment_id, mode, status="success", finished=2, seconds=10.0, stages=None
):
    timing_fields = (make_timestamp(1), make_timestamp(finished), seconds)
    return (
        run_id,
        experiment_id,
        mode,
        status,
        None,
        *timing_fields,
        stages,
        None,
        None,
        None,
    )


def create_training_runs_df(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.TRAINING_RUNS)


def create_report_files_df(spark, report_type, *versions):
    rows = [
        (n, experiment_id, report_type, make_timestamp(1), text)
        for n, (experiment_id, text) in enumerate(versions)
    ]
    return spark.createDataFrame(rows, schemas.REPORT_FILES)


def test_missing_stage_metrics_default_to_zero(spark):
    stages = [("b", NAN, 5.0), None, ("a", None, NAN), ("b", 2.0, None)]
    runs_df = create_training_runs_df(
        spark, *[run(1, 1, WITH, stages=stages)] * 2, run(2, 1, "other")
    )

    summary_df = runs.run_summary(runs_df)[
        "run_id", "stage_count", "stage_seconds", "peak_memory_mb"
    ]
    assert_rows_equal(summary_df, [(1, 3, 2, 5), (2, 0, 0, 0)])
    timings_df = runs.stage_timings(runs_df).drop("experiment_id", "training_mode")
    assert_rows_equal(timings_df, [(1, "b", 2, 0), (2, "b", 0, 5), (3, "a", 0, 0)])


def test_mode_comparison_uses_latest_successful_runs(spark):
    runs_df = create_training_runs_df(
        spark,
        run(1, 1, WITHOUT, finished=None, seconds=20.0),
        run(2, 1, WITH, finished=3, seconds=15.0),
        run(3, 1, WITH, finished=None),
        run(4, 1, WITH, "error", finished=9),
        run(5, 2, WITH, seconds=NAN),
        run(6, 2, WITHOUT, "error"),
        run(7, 3, WITH),
        run(8, 4, "other"),
    )

    expected_statuses = [
        (1, 2, 0, "success"),
        (2, 1, 1, "partial_success"),
        (3, 1, 0, "failed"),
    ]
    assert_rows_equal(runs.comparison_status(runs_df), expected_statuses)
    deltas_df = runs.mode_deltas(runs_df).filter(
        "metric IN ('total_duration_sec', 'rmse')"
    )
    assert_rows_equal(
        deltas_df,
        [(1, "total_duration_sec", 20, 15, -5, -25), (1, "rmse", 0, 0, 0, None)],
    )
    kpis_df = runs.mode_kpis(runs_df).filter(
        "experiment_id IN (2, 4) AND training_mode = 'with_worker'"
    )
    default_kpis = (False, 0, 0, "—", *[0] * 8)
    assert_rows_equal(
        kpis_df,
        [(2, WITH, "success", *default_kpis), (4, WITH, "error", *default_kpis)],
    )


def test_mode_benchmark_excludes_non_finite_metrics(spark):
    duration_pairs = [
        (10.0, 7.0),
        (0.0, 1.0),
        (5.0, 5.0),
        (1.0, 11.0),
        (NAN, 1.0),
        (1.0, float("inf")),
    ]
    stages = [("a", 1.0, 4.0), ("b", 1.0, float("inf")), None]
    run_rows = [
        run(
            2 * n + mode_index,
            n,
            mode,
            seconds=pair[mode_index],
            stages=stages if n == 0 else None,
        )
        for n, pair in enumerate(duration_pairs)
        for mode_index, mode in enumerate((WITHOUT, WITH))
    ]

    metrics = {
        row[0]: row[1:]
        for row in runs.mode_benchmark(
            create_training_runs_df(spark, *run_rows)
        ).collect()
    }

    assert len(metrics) == 9
    assert metrics["total_duration_sec"] == (
        4,
        4,
        6,
        2,
        0.5,
        round((94 / 3) ** 0.5, 9),
        1,
        2,
    )
    assert metrics["peak_memory_mb"] == (1, 4, 4, 0, 0, None, 0, 0)
    assert metrics["rmse"] == (0, None, None, None, None, None, 0, 0)
