"""DuckDB SQL equivalents of the jobs in `steps`."""

from basketkin.plans.inputs_sql import (
    ACCEPTED_LINES,
    DATED_SALES,
    IS_COMPLEMENT,
    LINES,
    STORED_PAIRS,
    YEAR_SCORES,
    YEAR_SUBSTITUTES,
    counts_sql,
    enriched_pairs_sql,
)

ATTACH_WEEK = (
    f"SELECT store_id, product_id, customer_id, basket_id, week_id FROM ({DATED_SALES})"
)

FILTER_WEEK_WINDOW = (
    f"{ATTACH_WEEK} QUALIFY week_id - min(week_id) OVER () BETWEEN 1 AND 52"
)


def _resolve_basket_key_sql(key: str) -> str:
    return f"""
    SELECT basket_id, max({key}) AS {key} FROM ({DATED_SALES}) WHERE {key} IS NOT NULL GROUP BY 1"""


def _fill_basket_key_sql(key: str) -> str:
    return f"""
    SELECT d.* REPLACE (b.{key} AS {key})
    FROM ({ATTACH_WEEK}) d JOIN ({_resolve_basket_key_sql(key)}) b USING (basket_id)"""


def _pair_counts_sql(columns: str, condition: str = "true") -> str:
    return counts_sql(
        LINES, f"SELECT product_a, product_b, {columns} FROM pairs WHERE {condition}"
    )


BASKET_CUSTOMER = _resolve_basket_key_sql("customer_id")

BASKET_STORE = _resolve_basket_key_sql("store_id")

FILL_BASKET_CUSTOMER = _fill_basket_key_sql("customer_id")

FILL_BASKET_STORE = _fill_basket_key_sql("store_id")

PREPARE_LINES = LINES

AT_GRAIN = f"""
    SELECT l.* REPLACE (brand_name AS product_id)
    FROM ({LINES}) l JOIN product_dim USING (product_id) WHERE brand_name IS NOT NULL"""

VALIDATE_LINES = f"""
    WITH lines AS ({ACCEPTED_LINES}),
    baskets AS (
        SELECT count(DISTINCT customer_id) AS customers, count(DISTINCT store_id) AS stores,
               count(DISTINCT week_id) AS weeks
        FROM lines GROUP BY basket_id)
    SELECT 'null_store' AS check_name, count(*) - count(store_id) AS violations FROM lines
    UNION ALL SELECT 'null_product', count(*) - count(product_id) FROM lines
    UNION ALL SELECT 'null_customer', count(*) - count(customer_id) FROM lines
    UNION ALL SELECT 'null_basket', count(*) - count(basket_id) FROM lines
    UNION ALL SELECT 'null_week', count(*) - count(week_id) FROM lines
    UNION ALL SELECT 'basket_many_customers', count(*) FROM baskets WHERE customers > 1
    UNION ALL SELECT 'basket_many_stores', count(*) FROM baskets WHERE stores > 1
    UNION ALL SELECT 'basket_many_weeks', count(*) FROM baskets WHERE weeks > 1"""

BASKET_ITEMS = f"""
    SELECT customer_id, basket_id, list(DISTINCT product_id ORDER BY product_id) AS products
    FROM ({LINES}) GROUP BY 1, 2"""

PRODUCT_COUNTS = counts_sql(LINES, "SELECT * EXCLUDE (model_id) FROM products")

PAIR_BASKET_COUNTS = _pair_counts_sql("baskets_both", "baskets_both > 0")

PAIR_CUSTOMER_COUNTS = _pair_counts_sql(
    "customers_both, baskets_any, baskets_a, baskets_b"
)

SHARED_WEEKS = _pair_counts_sql("customers_both, weeks_both")

SHARED_STORES = _pair_counts_sql("customers_both, stores_both")

PAIR_COUNTS = counts_sql(LINES, "SELECT * EXCLUDE (model_id) FROM pairs")

BASKET_PAIRS = f"""
    SELECT customer_id, basket_id, product_a, product_b
    FROM (SELECT *, unnest(products) AS product_a FROM ({BASKET_ITEMS}))
    JOIN ({YEAR_SCORES}) USING (product_a)
    WHERE {IS_COMPLEMENT} AND list_contains(products, product_b)"""

CUSTOMER_PAIRS = f"""
    WITH lines AS ({LINES}),
    rivals AS ({YEAR_SUBSTITUTES})
    SELECT customer_id, product_a, product_b, count(DISTINCT basket_id) AS baskets_any,
           count(DISTINCT basket_id) FILTER (product_id = product_a) AS baskets_a,
           count(DISTINCT basket_id) FILTER (product_id = product_b) AS baskets_b
    FROM rivals JOIN (SELECT DISTINCT customer_id, product_id AS product_a FROM lines)
        USING (product_a)
    JOIN lines USING (customer_id) GROUP BY 1, 2, 3 HAVING baskets_b > 0"""

ENRICH_PAIRS = enriched_pairs_sql("model_")

SCORE_MODEL = f"SELECT * EXCLUDE (model_id) FROM ({YEAR_SCORES})"

AFFINITY_GRAPH = f"""
    SELECT model_id, product_a, product_b, similarity_index, role_index
    FROM ({STORED_PAIRS}) WHERE similarity_index > 100"""
