from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from basketkin import OutputFolder, load_scores, materialize, save_scores
from basketkin.sources.scratch import ScratchChain, scratch_scope, shared_root
from tests.support import (
    SCORE_SCHEMA,
    snapshot_files,
    read_parquet_rows,
    get_physical_plan,
    rows_of,
    table,
)


@pytest.fixture
def rows(spark):
    return lambda *values: table(spark, values, "key long, value string")


def get_table_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_failed_write_commits_no_tables(spark, rows, tmp_path):
    OutputFolder(spark, tmp_path).write(
        {"first": rows((1, "old")), "other": rows((3, "old"))}
    )
    failing_df = (
        rows((2, "new"))
        .repartition(1)
        .filter(F.assert_true(F.col("key") == 0).isNull())
    )
    with pytest.raises(Exception, match="is not true"):
        OutputFolder(spark, tmp_path).write(
            {"first": rows((1, "new")), "second": failing_df}
        )
    folder = OutputFolder(spark, tmp_path)
    assert rows_of(folder.read("other")) == [(3, "old")]
    for name in ("first", "second"):
        with pytest.raises(FileNotFoundError):
            folder.read(name)


def test_failed_update_is_rolled_back(spark, rows, tmp_path):
    with OutputFolder(spark, tmp_path).update(attempt=1) as update:
        update.replace("first", rows((1, "old")))
    with pytest.raises(InterruptedError), OutputFolder(spark, tmp_path).update(
        attempt=2
    ) as update:
        update.replace("first", rows((1, "new")))
        update.replace("second", rows((2, "new")))
        raise InterruptedError
    folder = OutputFolder(spark, tmp_path).recover()
    assert rows_of(folder.read("first")) == [(1, "old")] and folder.notes == {
        "attempt": 1
    }
    assert not folder.has("second")


def test_rerun_overwrites_table_and_preserves_unrelated_files(spark, rows, tmp_path):
    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs" / "keep.txt").write_text("someone else's file")
    for value in ("old", "new"):
        assert OutputFolder(spark, tmp_path).write({"t": rows((1, value))}) == {"t": 1}
    assert rows_of(spark.read.parquet(f"{tmp_path}/t")) == [(1, "new")]
    assert read_parquet_rows(tmp_path / "t") == [(1, "new")]
    with pytest.raises(FileExistsError):
        OutputFolder(spark, tmp_path).write({"theirs": rows()})
    assert (tmp_path / "theirs" / "keep.txt").exists()


def test_append_is_idempotent_per_batch(spark, rows, tmp_path):
    for key in (0, 1, 2, 2):
        with OutputFolder(spark, tmp_path).update() as update:
            update.append("t", rows(*[(key, "x")] * key), batch=key)
    assert read_parquet_rows(tmp_path / "t") == [(1, "x"), (2, "x"), (2, "x")]


@pytest.mark.parametrize("bucket_by", [None, "key % 4"])
def test_upsert_updates_deletes_and_reinserts_keys(spark, rows, tmp_path, bucket_by):
    def upsert(*changes) -> None:
        with OutputFolder(spark, tmp_path).update() as update:
            update.upsert("t", rows(*changes), ["key"], F.isnull("value"), bucket_by)

    upsert((1, "a"), (1, "a"), (2, "b"), (3, "c"), (9, None))
    bucket_snapshot = snapshot_files(tmp_path / "t" / "bucket=3")
    upsert((1, "x"), (2, None), (4, "d"))
    upsert()
    upsert((2, "y"), (2, "z"), (4, None))
    expected = [(1, "x"), (2, "y"), (2, "z"), (3, "c")]
    assert rows_of(OutputFolder(spark, tmp_path).read("t")) == expected
    assert read_parquet_rows(tmp_path / "t") == expected
    assert rows_of(spark.read.parquet(f"{tmp_path}/t"), "key", "value") == expected
    assert snapshot_files(tmp_path / "t" / "bucket=3") == bucket_snapshot and bool(
        bucket_snapshot
    ) == bool(bucket_by)


def test_load_scores_prunes_partitions_by_model_id(spark, tmp_path):
    scores = [(model_id, 1, 2, 150, 50) for model_id in range(-3, 40)]
    save_scores(table(spark, scores, SCORE_SCHEMA), tmp_path)
    assert rows_of(load_scores(spark, tmp_path)) == scores
    model_scores = load_scores(spark, tmp_path, model_id=-2)
    assert rows_of(model_scores) == [(-2, 1, 2, 150, 50)]
    assert "PartitionFilters: [isnotnull(bucket" in get_physical_plan(model_scores)
    assert "EqualTo(model_id,-2)" in get_physical_plan(model_scores)


def test_scratch_tables_use_shared_root_and_are_deleted_on_scope_exit(spark, rows):
    outer_folder = get_table_folder(materialize(rows((1, "a"))))
    with scratch_scope():
        scoped_folder = get_table_folder(materialize(rows((1, "a"))))
        assert scoped_folder.parent == Path(urlparse(shared_root(spark)).path)
    assert outer_folder.exists() and not scoped_folder.exists()


def test_scratch_chain_retains_only_latest_result(rows):
    chain, latest_df, folders = ScratchChain(), rows((1, "a")), []
    with scratch_scope():
        for _ in range(2):
            with chain.step():
                intermediate_df = materialize(
                    latest_df.withColumn("key", F.col("key") + 1)
                )
                latest_df = chain.keep(intermediate_df)
                folders += [
                    get_table_folder(intermediate_df),
                    get_table_folder(latest_df),
                ]
        assert [folder.exists() for folder in folders] == [False, False, False, True]
        assert rows_of(latest_df) == [(3, "a")]
    assert not folders[-1].exists()


def test_shared_root_falls_back_to_warehouse_without_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:///w"}
    )
    assert shared_root(session) == "hdfs:///w"
