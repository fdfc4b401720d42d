"""DuckDB SQL equivalents of the `upkeep` jobs."""

from basketkin.plans.inputs_sql import (
    DATED_SALES,
    LINES,
    YEAR_SCORES,
    counts_sql,
    lines_sql,
    mirrored_pairs_sql,
    pairs_from_lines_sql,
)

REPLACE_STORED_MODEL = counts_sql(
    LINES,
    """,
    target AS (SELECT min(model_id) AS id FROM model_totals),
    facts AS (
        SELECT * FROM (
            SELECT model_id, model_desc, total_customers FROM model_totals
            UNION ALL BY NAME SELECT model_id, basket_count FROM model_products
            UNION ALL BY NAME SELECT model_id, customers_both FROM model_pairs)
        WHERE model_id IS DISTINCT FROM (SELECT id FROM target)
        UNION ALL BY NAME
        SELECT (SELECT id FROM target) AS model_id, * FROM (
            SELECT 'recount' AS model_desc, count(DISTINCT customer_id) AS total_customers
            FROM counted
            UNION ALL BY NAME SELECT basket_count FROM products
            UNION ALL BY NAME SELECT customers_both FROM pairs))
    SELECT model_id, max(model_desc) AS model_desc, max(total_customers) AS total_customers,
           count(basket_count) AS product_rows, count(customers_both) AS pair_rows,
           coalesce(sum(basket_count), 0)::BIGINT AS basket_count_sum,
           coalesce(sum(customers_both), 0)::BIGINT AS customers_both_sum
    FROM facts WHERE model_id IS NOT NULL GROUP BY model_id""",
)


def _basket_contents_sql(dated_sales_sql: str) -> str:
    return f"""
    SELECT basket_id, customer_id, store_id, list_sort(list([product_id, week_id])) AS content
    FROM ({lines_sql(dated_sales_sql)}) GROUP BY basket_id, customer_id, store_id"""


MERGE_LATE_SALES = f"""
    SELECT basket_id,
           CASE WHEN b.content IS NULL THEN 'insert' WHEN a.content IS NULL THEN 'delete'
                ELSE 'update' END AS change_type,
           b.customer_id AS customer_before, a.customer_id AS customer_after,
           b.store_id AS store_before, a.store_id AS store_after,
           coalesce(len(b.content), 0) AS lines_before, coalesce(len(a.content), 0) AS lines_after
    FROM ({_basket_contents_sql(f"SELECT * FROM ({DATED_SALES}) WHERE delay_days <= 2")}) b
    FULL JOIN ({_basket_contents_sql(DATED_SALES)}) a USING (basket_id)
    WHERE b.content IS DISTINCT FROM a.content
       OR b.customer_id <> a.customer_id OR b.store_id <> a.store_id"""

_LATEST_YEAR = lines_sql(DATED_SALES, "week_id BETWEEN latest - 52 AND latest - 1")
LATEST_YEAR_SCORES = f"SELECT * EXCLUDE (model_id) FROM ({mirrored_pairs_sql(pairs_from_lines_sql(_LATEST_YEAR))})"

REFRESH_SCORES_LATEST_YEAR = f"""
    SELECT product_a, product_b,
           CASE WHEN o.role_index IS NULL THEN 'insert' WHEN n.role_index IS NULL THEN 'delete'
                WHEN o = n THEN 'same' ELSE 'update' END AS change_type,
           n.similarity_index, n.role_index, n.stores_both, n.weeks_both_reported,
           o.similarity_index AS old_similarity_index, o.role_index AS old_role_index
    FROM (SELECT * EXCLUDE (model_id) FROM ({YEAR_SCORES})) o
    FULL JOIN ({LATEST_YEAR_SCORES}) n USING (product_a, product_b)"""
