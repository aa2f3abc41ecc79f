"""Tests for scratch storage and concurrent jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from deedmart import runtime


def session(master: str, settings: dict[str, str]):
    """Return a minimal SparkSession stub for resolving the scratch directory."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    conf = SimpleNamespace(get=settings.get, set=settings.__setitem__)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_uses_configured_checkpoint_dir():
    cluster_session = session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert runtime.new_scratch_path(cluster_session, "rows").startswith(
        "hdfs:///shared/deedmart-rows-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(session(master, {}))


def test_local_session_reuses_one_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session = session("local[2]", {})
    assert runtime.get_shared_folder(local_session) == runtime.get_shared_folder(
        local_session
    )
    assert Path(runtime.get_shared_folder(local_session)).parent == tmp_path


def test_scratch_scope_removes_only_tables_created_inside_it(spark):
    def write_scratch_file() -> Path:
        (file,) = runtime.materialize(spark.range(1).coalesce(1)).inputFiles()
        return Path(file.removeprefix("file://"))

    unscoped_file = write_scratch_file()
    with runtime.scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *runtime.run_concurrently(spark, write_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)


def test_partition_count_scales_with_input_and_smaller_split_size_is_preserved(spark):
    conf_keys = ("shuffle.partitions", "files.maxPartitionBytes")

    def get_settings() -> list[str]:
        return [spark.conf.get(f"spark.sql.{name}") for name in conf_keys]

    original_settings = get_settings()
    large_df = spark.range(100 * runtime.TASK_BYTES // 8)
    with runtime.sized_tasks(spark, large_df, large_df):
        assert get_settings() == ["200", str(runtime.TASK_BYTES)]
    assert get_settings() == original_settings

    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "id bigint")
    with runtime.session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        with runtime.sized_tasks(spark, unknown_size_df):
            assert get_settings() == [original_settings[0], "1024"]


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(9).count())
        )
    assert results == [9]
