"""The retailer's input tables: one Parquet file or folder each, with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_MODEL_TAG = "model_id bigint, model_desc string"

SCHEMAS = {
    "store_sales": (
        "ss_ticket_number bigint, ss_item_sk bigint, ss_customer_sk bigint, ss_store_sk bigint, "
        "ss_sold_date_sk bigint, ss_quantity int, ss_sales_price decimal(7,2), "
        "ss_loaded_at timestamp_ntz"
    ),
    "date_dim": "d_date_sk bigint, d_date date, d_week_seq bigint",
    "product_dim": (
        "product_id bigint, product_desc string, brand_name string, section_name string, "
        "category_name string, department_name string, delist_planned boolean"
    ),
    "store_dim": "store_id bigint, store_name string, region_name string, store_format string",
    "promotions": (
        "promo_id bigint, product_id bigint, mechanic string, start_week bigint, end_week bigint"
    ),
    "basket_payments": "ticket_number bigint, card_token string, tender string",
    "stock_outs": (
        "outage_id bigint, store_id bigint, product_id bigint, started_at timestamp_ntz, "
        "ended_at timestamp_ntz"
    ),
    "purchase_files": "file_name string, line_no bigint, line_text string",
    "model_totals": (
        f"{_MODEL_TAG}, total_customers bigint, total_baskets bigint, total_weeks bigint, "
        "total_stores bigint"
    ),
    "model_products": (
        f"{_MODEL_TAG}, product_id bigint, customer_count bigint, basket_count bigint, "
        "week_count bigint, store_count bigint"
    ),
    "model_pairs": (
        f"{_MODEL_TAG}, product_a bigint, product_b bigint, customers_both bigint, "
        "baskets_any bigint, baskets_a bigint, baskets_b bigint, baskets_both bigint, "
        "stores_both bigint, weeks_both bigint"
    ),
}


@dataclass(frozen=True)
class Warehouse:
    """A folder of `<table>.parquet` inputs."""

    spark: SparkSession
    folder: str

    def table(self, name: str, declared: bool = True) -> DataFrame:
        """Read a table, inferring its schema if `declared` is false or none is declared."""
        reader = self.spark.read
        if declared and name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(self.path(name))

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"
