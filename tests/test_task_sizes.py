"""Larger inputs increase the task count rather than the task size, without changing results."""

from __future__ import annotations

import uuid

import pytest

from basketkin import session
from basketkin.operators.prepare import fill_from_baskets
from basketkin.plans.catalog import all_jobs
from basketkin.sources import files, outputs
from tests.support import get_physical_plan, rows_of, spark_settings

NUM_PARTITIONS = 8
JOBS = [
    "customer_profiles",
    "outsized_customers",
    "pair_customer_counts",
    "merge_late_sales",
    "sales_drop_funnel",
    "approx_pair_table_size",
    "total_counts",
    "validate_sales",
    "fill_basket_store",
]
TABLES = {
    "store_sales": (
        3000,
        "id div 3 AS ss_ticket_number",
        "id * id % 23 AS ss_item_sk",
        "CASE WHEN id % 7 = 0 THEN NULL WHEN id < 900 THEN 0 ELSE id div 12 END AS ss_customer_sk",
        "nullif(id % 5, 0) AS ss_store_sk",
        "id div 3 % 21 AS ss_sold_date_sk",
        "timestamp_ntz '2024-01-01' + make_dt_interval(INT(id % 13)) AS ss_loaded_at",
    ),
    "date_dim": (
        21,
        "id d_date_sk",
        "date '2024-01-01' + INT(id) d_date",
        "id div 7 d_week_seq",
    ),
    "product_dim": (15, "id AS product_id", "STRING(id % 4) AS brand_name"),
    "store_dim": (4, "id AS store_id", "STRING(id % 2) AS region_name"),
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    for name, (num_rows, *columns) in TABLES.items():
        writer = spark.range(num_rows, numPartitions=1).selectExpr(*columns).write
        writer.option("parquet.block.size", 8192).parquet(
            f"{warehouse_dir}/{name}.parquet"
        )
    return str(warehouse_dir)


@pytest.fixture
def assert_is_split(spark, monkeypatch):
    def get_rows_and_max_tasks(job: str, warehouse_dir: str) -> tuple[list[tuple], int]:
        sc = spark.sparkContext
        group_id = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", group_id)
        with spark_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
            rows = rows_of(all_jobs()[job](spark, warehouse_dir))
        sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
        stages = (
            tracker.getStageInfo(stage_id)
            for info in job_infos
            if info
            for stage_id in info.stageIds
        )
        return rows, max(stage.numTasks for stage in stages if stage)

    def check(job: str, warehouse_dir: str, lines_path: str) -> None:
        expected, baseline_tasks = get_rows_and_max_tasks(job, warehouse_dir)
        monkeypatch.setattr(
            session, "TASK_BYTES", files.size(spark, lines_path) // NUM_PARTITIONS
        )
        actual, split_tasks = get_rows_and_max_tasks(job, warehouse_dir)
        assert (
            expected
            and actual == expected
            and baseline_tasks < NUM_PARTITIONS <= split_tasks
        )

    return check


def test_sized_session_keeps_finer_partitioning_and_does_not_modify_parent(spark):
    conf_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.shuffle.partitions",
        "fs.some.option",
    )
    parent_session = session.clone_session(
        spark, dict(zip(conf_keys, ("2MB", "100", "on")))
    )
    small, large = (
        session.create_sized_session(parent_session, size)
        for size in (100 << 20, 10 << 30)
    )
    assert [*map(small.conf.get, conf_keys)] == [str(2 << 20), "100", "on"]
    assert [*map(large.conf.get, conf_keys)] == [str(2 << 20), "2560", "on"]
    assert [*map(parent_session.conf.get, conf_keys)] == ["2MB", "100", "on"]
    assert (
        session.create_sized_session(parent_session, session.TASK_BYTES)
        is parent_session
    )


@pytest.fixture
def open_files(spark, warehouse, monkeypatch):
    """Record each bucketed write's concurrent writer limit, above which a task has to sort."""
    writer_limits = []
    original_with_bucket = outputs._with_bucket

    def with_bucket_spy(df, bucket_spec):
        writer_limits.append(
            int(df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        return original_with_bucket(df, bucket_spec)

    input_bytes = files.size(spark, f"{warehouse}/store_sales.parquet")
    monkeypatch.setattr(session, "TASK_BYTES", input_bytes // 2)
    monkeypatch.setattr(outputs, "_with_bucket", with_bucket_spy)
    return writer_limits


def test_fill_from_baskets_uses_skew_join_for_oversized_basket(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_BYTES", 20_000)
    parent_session = session.clone_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    ids_df = session.create_sized_session(parent_session, 160_000).range(
        60_000, numPartitions=8
    )
    lines_df = ids_df.selectExpr(
        "IF(id % 2 = 0, 0, id) AS basket_id", "xxhash64(id) AS product_id"
    )
    baskets_df = ids_df.selectExpr("id AS basket_id", "id % 5 AS store_id")
    filled_df = fill_from_baskets(lines_df, baskets_df, ["store_id"])
    assert len(filled_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(filled_df, "simple")
