"""Test scratch storage, concurrent jobs and versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.compare import collect_tuples
from tillhouse import storage
from tillhouse.session import run_concurrently
from tillhouse.sources.versioned import VersionedTable


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3, numPartitions=1), "numbers")
    assert collect_tuples(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_iterate_until_keeps_only_final_iteration_output(spark):
    def halve_ids(df):
        return df.selectExpr("id DIV 2 AS id").distinct()

    result_df = storage.iterate_until(
        spark.range(8), halve_ids, lambda df: df.count() == 1, "halves"
    )
    (scratch_dir,) = Path(spark.conf.get("spark.checkpoint.dir")).glob("halves-*")
    assert collect_tuples(result_df) == [(0,)] and len(list(scratch_dir.iterdir())) == 1


def test_create_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(sparkContext=mock_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_scratch_dir(mock_spark, "anything")


def test_pending_folder_is_removed_on_error_without_deleting_other_files(
    spark, tmp_path
):
    (tmp_path / "kept").write_text("x")
    with pytest.raises(KeyError), storage.pending_folder(
        spark, str(tmp_path)
    ) as pending_dir:
        Path(pending_dir, "half-written").write_text("x")
        raise KeyError
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_run_concurrently_waits_for_other_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {
                "bad": lambda: 1 / 0,
                "good": lambda: results.append(spark.range(5).count()),
            },
        )
    assert results == [5]


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    for version in range(3):
        table.write(
            table.with_previous(spark.range(version, version + 1), version), version
        )
    with pytest.raises(PySparkException):
        table.write(
            spark.range(1).selectExpr("bigint(raise_error('lost')) AS id"),
            table.next_version(),
        )
    table.write(spark.range(100), 2)
    assert sorted(collect_tuples(table.read())) == [(0,), (1,), (2,)]
    assert table.next_version() == 3
