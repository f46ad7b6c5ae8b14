from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfwise import cluster
from tests.support import assert_rows_equal, list_scratch_tables


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        cluster.get_checkpoint_dir(make_fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_checkpoint_dir(make_fake_session("yarn", None))


def test_release_deletes_only_materialized_files(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/mine")
    source_df = spark.read.parquet(f"{tmp_path}/mine")
    materialized_df, row_count = cluster.materialize_with_count(source_df)
    materialized_path = Path(materialized_df.inputFiles()[0].removeprefix("file:"))

    assert row_count == 3
    assert materialized_path.is_relative_to(
        cluster.get_checkpoint_dir(spark).removeprefix("file:")
    )
    cluster.release_materialized(materialized_df)
    cluster.release_materialized(source_df)
    assert not materialized_path.exists()
    assert_rows_equal(source_df, [(0,), (1,), (2,)])


def test_empty_dataframe_can_be_materialized(spark):
    materialized_df, row_count = cluster.materialize_with_count(
        spark.range(5).filter("false")
    )
    assert (row_count, materialized_df.count(), materialized_df.columns) == (
        0,
        0,
        ["id"],
    )


def test_parallel_actions_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        cluster.run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(4).count())
        )
    assert results == [4]


def test_partition_count_scales_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    counts = [
        cluster.choose_num_partitions(spark, n_rows, 10, 1_000)
        for n_rows in (0, 10 * cores + 5, 10**9)
    ]
    assert counts == [1, cores, 10**6]


def test_scratch_scope_deletes_tables_from_all_threads_unless_retained(spark):
    initial_tables = list_scratch_tables(spark)

    with cluster.scratch_scope():
        with pytest.raises(ZeroDivisionError), cluster.scratch_scope() as retain:
            retained_df = retain(cluster.materialize(spark.range(2)))
            cluster.run_in_parallel(
                spark, lambda: cluster.materialize(spark.range(1)), lambda: 1 / 0
            )
        assert (
            len(list_scratch_tables(spark) - initial_tables) == 1
            and retained_df.count() == 2
        )

    assert list_scratch_tables(spark) == initial_tables
