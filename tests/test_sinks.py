from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from custweave.sinks import folders, parquet
from custweave.sinks.parquet import replace_parquet
from custweave.sinks.scratch import (
    cleanup_scratch,
    materialize,
    get_shared_folder,
    temporary_table,
)
from custweave.sources.tables import read_staged
from tests.compare import assert_same_rows


def make_failing_df(spark):
    return spark.range(4).select(
        when(col("id") < 3, col("id")).otherwise(raise_error("lost")).alias("id")
    )


def test_replace_overwrites_existing_rows(spark, tmp_path):
    folder = str(tmp_path / "out")
    replace_parquet(spark.range(3), folder)
    replace_parquet(spark.range(7, 8).toDF("other"), folder)
    assert [row.asDict() for row in spark.read.parquet(folder).collect()] == [
        {"other": 7}
    ]


def test_failed_write_leaves_existing_output_intact(spark, tmp_path):
    folder = tmp_path / "out"
    replace_parquet(spark.range(2), str(folder))
    before = sorted(folder.iterdir())
    with pytest.raises(PySparkException, match="lost"):
        replace_parquet(make_failing_df(spark), str(folder))
    assert sorted(folder.iterdir()) == before


def test_replace_writes_once_and_retains_previous_version(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "out")
    writes = []
    original_write = parquet.overwrite_parquet
    replace_parquet(spark.range(1), folder)
    monkeypatch.setattr(
        parquet, "overwrite_parquet", lambda *args: writes.append(original_write(*args))
    )
    replace_parquet(spark.range(7, 8), folder)
    [previous_version] = (tmp_path / "_versions" / "out").iterdir()
    assert len(writes) == 1 and spark.read.parquet(str(previous_version)).collect() == [
        (0,)
    ]


@pytest.mark.parametrize(
    "failing",
    [{0}, {1}, {1, 2}],
    ids=["first rename", "second rename", "and the way back"],
)
def test_previous_version_stays_readable_after_any_rename_failure(
    spark, tmp_path, monkeypatch, failing
):
    folder = str(tmp_path / "out")
    call_indexes = iter(range(9))
    replace_parquet(spark.range(1), folder)

    def flaky_rename(*args):
        if next(call_indexes) in failing:
            raise OSError("made to fail")
        folders.rename(*args)

    monkeypatch.setattr(parquet, "rename", flaky_rename)
    with pytest.raises(OSError, match="made to fail"):
        replace_parquet(spark.range(7, 8), folder)
    assert read_staged(spark, folder).collect() == [(0,)]
    assert (
        replace_parquet(spark.range(8, 9), folder).collect()
        == read_staged(spark, folder).collect()
        == [(8,)]
    )


def test_replace_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for wrong_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            replace_parquet(spark.range(1), str(wrong_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_replace_can_read_from_and_write_to_same_path(spark, tmp_path):
    stored = replace_parquet(spark.range(2), str(tmp_path / "out"))
    assert_same_rows(
        replace_parquet(
            stored.select((col("id") + 1).alias("id")), str(tmp_path / "out")
        ),
        [(1,), (2,)],
    )


def test_scratch_tables_use_shared_folder_and_temporary_tables_are_deleted(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(shared_dir) in path for path in materialize(spark.range(2)).inputFiles()
    )
    before = set(shared_dir.iterdir())
    with temporary_table(spark.range(2)) as df:
        assert df.count() == 2
    assert set(shared_dir.iterdir()) == before


def test_cleanup_scratch_preserves_folders_from_other_runs(spark):
    other_run_dir = Path(spark.conf.get("spark.checkpoint.dir"), "step-of-another-run")
    other_run_dir.mkdir()
    materialize(spark.range(2))
    cleanup_scratch()
    assert list(other_run_dir.parent.glob("step-*")) == [other_run_dir]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster)
