"""Resumable runs and incremental updates to stored tables."""

from __future__ import annotations

from dataclasses import replace

import pytest

from basketkin import (
    Limits,
    ModelRun,
    ModelTag,
    OutputFolder,
    count_model,
    load_counts,
    load_scores,
    save_counts,
    save_scores,
)
from basketkin.operators.counts import BY_MODEL
from basketkin.plans.run import write_scores
from basketkin.sources.models import register_counts, replace_model
from basketkin.sources.upkeep import LineStore, refresh_scores
from tests import naive
from tests.support import (
    LINE_SCHEMA,
    SALES_SCHEMA,
    SCORE_SCHEMA,
    snapshot_files,
    read_parquet_rows,
    rows_of,
    table,
)


def test_interrupted_run_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    lines = [(s, p, c, 100 * c + b, w) for s, p, c, b, w in naive.random_lines(seed=6)]
    calendar_df = table(
        spark, [(day, day) for day in range(12)], "d_date_sk long, d_week_seq long"
    )
    run = ModelRun(
        table(spark, lines, SALES_SCHEMA), calendar_df, str(tmp_path), skip_weeks=0
    )

    def resume_and_get_reused(model_run: ModelRun) -> list[bool]:
        return [report.reused for report in model_run.execute(resume=True).values()]

    def collect_scores() -> list[tuple]:
        unique_pairs_df = run.scores().filter("product_a < product_b")
        return rows_of(
            unique_pairs_df, "product_a", "product_b", "similarity_index", "role_index"
        )

    def simulate_crash(*_):
        raise InterruptedError

    reports = run.execute(until="counts")
    assert reports["lines"].rows == {"lines": len(lines)}
    assert reports["counts"].rows == {
        "totals": 1,
        "products": 12,
        "pairs": len(naive.pairs(lines)),
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OutputFolder, "_complete", simulate_crash)
        run.execute(resume=True)
    assert snapshot_files(tmp_path / "scores")
    with pytest.raises(FileNotFoundError):
        run.scores()

    assert resume_and_get_reused(run) == [
        True,
        True,
        False,
    ] and collect_scores() == naive.scores(lines)
    snapshot = snapshot_files(tmp_path)
    assert (
        resume_and_get_reused(run) == [True, True, True]
        and snapshot_files(tmp_path) == snapshot
    )

    relaxed_limits = Limits(0, 0, 0)
    assert resume_and_get_reused(replace(run, limits=relaxed_limits)) == [
        True,
        True,
        False,
    ]
    assert collect_scores() == naive.scores(lines, relaxed_limits)
    run.execute(until="lines")
    assert resume_and_get_reused(replace(run, limits=relaxed_limits)) == [
        True,
        False,
        False,
    ]

    subset_run = replace(
        run, sales=table(spark, lines[:200], SALES_SCHEMA), limits=relaxed_limits
    )
    assert resume_and_get_reused(subset_run) == [False, False, False]
    assert collect_scores() == naive.scores(lines[:200], relaxed_limits)


def test_replace_model_removes_old_rows_without_rewriting_other_buckets(
    spark, tmp_path
):
    old_lines = {model: naive.random_lines(seed=model) for model in (1, 2, 17)}
    rows = [
        (model, "old", *line) for model, lines in old_lines.items() for line in lines
    ]
    lines_df = table(spark, rows, f"model_id long, model_desc string, {LINE_SCHEMA}")
    save_counts(
        replace(count_model(lines_df, ["model_id", "model_desc"]), by=BY_MODEL),
        tmp_path,
    )
    snapshot = snapshot_files(tmp_path / "pairs" / "bucket=2")

    model_without_pairs = count_model(table(spark, [(1, 99, 1, 1, 1)], LINE_SCHEMA))
    for _ in range(2):
        replace_model(model_without_pairs, ModelTag(1, "new"), tmp_path)
    target_model = load_counts(spark, tmp_path, model_id=1)
    assert rows_of(target_model.totals) == [(1, "new", 1, 1, 1, 1)]
    assert rows_of(target_model.products) == [(1, "new", 99, 1, 1, 1, 1)]
    assert snapshot and snapshot == snapshot_files(tmp_path / "pairs" / "bucket=2")

    register_counts(load_counts(spark, tmp_path), prefix="shared")
    remaining = [
        (model, "old", *pair)
        for model in (2, 17)
        for pair in naive.pairs(old_lines[model])
    ]
    assert rows_of(spark.sql("SELECT * FROM shared_pairs")) == remaining
    assert read_parquet_rows(tmp_path / "pairs") == remaining
    num_pairs = len(remaining)
    row_counts = write_scores(load_counts(spark, tmp_path), tmp_path)
    assert row_counts == {
        "expectations": num_pairs,
        "flags": num_pairs,
        "final": 2 * num_pairs,
    }
    assert write_scores(target_model, tmp_path) == {
        "expectations": 0,
        "flags": 0,
        "final": 0,
    }


def test_late_arriving_lines_upsert_baskets_and_shift_window(spark, tmp_path):
    initial_lines = [
        (1, 1, 1, 10, 5),  # Before the window until an earlier week arrives
        (1, 1, None, 11, 6),  # No customer ID yet
        (1, 1, 2, 12, 6),
        (1, 1, 3, 13, 7),  # Dropped when the window shifts
        (1, 1, 4, 14, 6),  # Unaffected by either merge
    ]
    store = LineStore(spark, str(tmp_path))
    store.load(table(spark, initial_lines, LINE_SCHEMA), weeks=2)
    assert rows_of(store.lines(), "basket_id") == [(12,), (13,), (14,)]

    late_df = table(spark, [(None, 2, 7, 11, 6), (5, 1, None, 12, 9)], LINE_SCHEMA)
    assert rows_of(store.merge(late_df, "monday")) == [
        (11, "insert", None, 7, None, 1, 0, 2),
        (12, "update", 2, 2, 1, 5, 1, 1),
    ]
    snapshot = snapshot_files(tmp_path)
    assert (
        rows_of(store.merge(late_df, "monday")) == []
        and snapshot_files(tmp_path) == snapshot
    )

    earlier_week_df = table(spark, [(1, 1, None, 20, 4), (1, 2, 1, 11, 6)], LINE_SCHEMA)
    changes = rows_of(
        store.merge(earlier_week_df, "tuesday"), "basket_id", "change_type"
    )
    assert changes == [(10, "insert"), (11, "update"), (13, "delete")]
    assert rows_of(store.lines()) == [
        (1, 1, 1, 10, 5),
        (1, 1, 4, 14, 6),
        (1, 1, 7, 11, 6),
        (1, 2, 7, 11, 6),
        (1, 2, 7, 11, 6),
        (5, 1, 2, 12, 6),
    ]


@pytest.mark.parametrize("dropped", [(), ("model_id",)])
def test_refresh_writes_new_scores_and_is_idempotent(spark, tmp_path, dropped):
    def build_scores_df(pairs):
        rows = [
            (1, *pair, value, -1, 3, 4)
            for a, b, value in pairs
            for pair in ((a, b), (b, a))
        ]
        schema = f"{SCORE_SCHEMA}, stores_both long, weeks_both_reported long"
        return table(spark, rows, schema).drop(*dropped)

    save_scores(
        build_scores_df([(1, 2, 150), (1, 3, -1), (1, 4, 90)]), tmp_path, shared=False
    )
    new_scores_df = build_scores_df([(1, 2, 150), (1, 3, 120), (2, 3, 80)])
    changes_df = refresh_scores(new_scores_df.filter("product_a < product_b"), tmp_path)
    assert rows_of(changes_df.filter("product_a > product_b")) == [
        (2, 1, "same", 150, -1, 3, 4, 150, -1),
        (3, 1, "update", 120, -1, 3, 4, -1, -1),
        (3, 2, "insert", 80, -1, 3, 4, None, None),
        (4, 1, "delete", None, None, None, None, 90, -1),
    ]
    snapshot = snapshot_files(tmp_path / "scores")
    rerun_changes_df = refresh_scores(
        new_scores_df.filter("product_a < product_b"), tmp_path
    )
    assert rows_of(rerun_changes_df, "change_type") == [("same",)] * 6
    assert snapshot_files(tmp_path / "scores") == snapshot
    assert rows_of(load_scores(spark, tmp_path)) == rows_of(new_scores_df)


def test_shared_scores_refresh_requires_model_id_and_updates_only_that_model(
    spark, tmp_path
):
    schema = f"{SCORE_SCHEMA}, stores_both long, weeks_both_reported long"
    rows = [
        (model, *pair, 150, -1, 3, 4) for model in (1, 17) for pair in ((1, 2), (2, 1))
    ]
    save_scores(table(spark, rows, schema), tmp_path)
    new_scores_df = table(spark, [(0, 1, 2, 90, -1, 3, 4)], schema)
    with pytest.raises(ValueError, match="which model"):
        refresh_scores(new_scores_df, tmp_path)
    refresh_scores(new_scores_df, tmp_path, model_id=17)
    actual = rows_of(load_scores(spark, tmp_path), "model_id", "similarity_index")
    assert actual == [(1, 150), (1, 150), (17, 90), (17, 90)]
