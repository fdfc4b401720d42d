"""Test resumable, multi-pass pair counting."""

from __future__ import annotations

import math
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from basketkin import CountRun, ModelTag, load_counts, materialize
from basketkin.operators import cooccurrence
from basketkin.operators.counts import BASKETS_BOTH
from basketkin.operators.tiling import Tiling, Workload
from basketkin.plans.stages import count_in_passes
from tests import naive
from tests.support import snapshot_files, rows_of

LINES = naive.random_lines(seed=2, products=40)


@pytest.fixture
def source(tmp_path):
    (directory := tmp_path / "text").mkdir()
    records = ["|".join(map(str, line)) for line in LINES]
    for name, chunk in (("a.txt", records[:99]), ("b.txt", records[99:])):
        (directory / name).write_text("\n".join(["header", *chunk]))
    return directory


@pytest.mark.parametrize("passes", [1, 2, 3, 4, 7, 50])
@pytest.mark.parametrize("products", [0, 200, 50_000])
def test_passes_are_balanced_and_cover_each_tile_once(products, passes):
    tiling = Tiling.fit(Workload(products, 100 * products), cores=8, parts=passes)
    parts = [tiling.part(pass_index, passes).tiles for pass_index in range(passes)]
    assert [tile for part in parts for tile in part] == list(tiling.tiles)
    areas = [
        sum(1 + (tile < math.comb(tiling.blocks, 2)) for tile in part) for part in parts
    ]
    assert 0 < min(areas) and max(areas) <= 1.5 * sum(areas) / passes


def test_multiple_passes_reduce_peak_shuffle_size(spark):
    products = F.expr(
        "array_distinct(transform(sequence(1, 60), n -> pmod(hash(id, n), 5000)))"
    )
    baskets = spark.range(3000, numPartitions=1).select(products.alias("products"))
    baskets = materialize(baskets.withColumn("kind", F.lit("basket")))

    def shuffle_bytes(tiling: Tiling) -> int:
        partitioned = cooccurrence._partition_holders(
            baskets, [BASKETS_BOTH], (), tiling
        )
        return partitioned.agg(F.sum(F.length("pieces"))).first()[0]

    pass_bytes = [
        shuffle_bytes(Tiling(8).part(pass_index, 4)) for pass_index in range(4)
    ]
    assert sum(pass_bytes) == shuffle_bytes(Tiling(8)) and max(pass_bytes) < 0.35 * sum(
        pass_bytes
    )


def test_interrupted_run_resumes_from_incomplete_pass(
    spark, source, tmp_path, monkeypatch
):
    output = tmp_path / "counts"
    write_pass = CountRun.write_pass
    new_shuffle_files = set()
    run = CountRun(spark, str(source), str(output), 3, "|", ModelTag(5, "five"))
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files() -> set:
        return {
            path for root in local_dirs for path in Path(root).glob("*/shuffle_*.data")
        }

    def interrupt_second_pass(self, pairs, pass_no):
        existing_files = list_shuffle_files()
        write_pass(
            self, pairs.filter("product_b < 9") if pass_no == 2 else pairs, pass_no
        )
        new_shuffle_files.update(list_shuffle_files() - existing_files)
        if pass_no == 2:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CountRun, "write_pass", interrupt_second_pass)
        run.execute()
    with pytest.raises(FileNotFoundError):
        load_counts(spark, output)
    first_pass_files = snapshot_files(output / "pairs" / "pass_no=1")
    assert (
        snapshot_files(output / "pairs" / "pass_no=2")
        and not (output / "pairs/_SUCCESS").exists()
    )

    assert run.execute(until=2) == [2] and run.execute() == [3]
    final_files = snapshot_files(output)
    assert (
        run.execute() == []
        and snapshot_files(output) == final_files >= first_pass_files
    )
    assert not new_shuffle_files & list_shuffle_files()
    expected = [naive.totals(LINES)], naive.products(LINES), naive.pairs(LINES)
    for stored, rows in zip(load_counts(spark, output).tables().values(), expected):
        assert rows_of(stored) == [(5, "five", *row) for row in rows]
    assert set(rows_of(run.pairs(), "pass_no")) == {(1,), (2,), (3,)}

    single_pass_counts = count_in_passes(spark, source, output, passes=1, delimiter="|")
    assert rows_of(single_pass_counts) == [
        (1, "files", *row, 1) for row in naive.pairs(LINES)
    ]


def test_new_input_restarts_run_and_malformed_line_raises(spark, tmp_path):
    (source := tmp_path / "text").mkdir()
    (source / "empty.txt").write_text("header\n")
    run = CountRun(
        spark, str(source), str(tmp_path / "counts"), passes=1, delimiter="|"
    )
    assert run.execute() == [1] and rows_of(run.pairs()) == []
    (source / "late.txt").write_text("header\n1|2||4|5\n")
    with pytest.raises(Exception, match="Bad or empty field in .*late.txt"):
        run.execute()
    with pytest.raises(FileNotFoundError):
        run.pairs()
    with pytest.raises(ValueError):
        replace(run, passes=0)
