"""DuckDB SQL equivalents of the jobs in `stages`."""

from basketkin.plans.inputs_sql import (
    ACCEPTED_LINES,
    EXTRACT_LINES,
    LINES,
    MEASURES,
    STORED_SCORES,
    YEAR_SCORES,
    counts_sql,
    lines_sql,
    mirrored_pairs_sql,
    pairs_from_lines_sql,
    scored_pairs_sql,
)

BUILD_PURCHASE_LINES = LINES

READ_PURCHASE_FILES = ACCEPTED_LINES

BAD_EXTRACT_LINES = f"""
    SELECT DISTINCT file_name, line_no, line_text
    FROM purchase_files JOIN ({EXTRACT_LINES}) USING (file_name, line_no)
    WHERE line_no <> 1 AND NOT good"""

REFUSED_FILES = f"""
    SELECT file_name, count(*) AS bad_lines, min(line_no) AS first_bad_line
    FROM ({BAD_EXTRACT_LINES}) GROUP BY file_name"""

EXTRACT_TOTALS = f"""
    SELECT 1::BIGINT AS model_id, 'files' AS model_desc,
           count(DISTINCT customer_id) AS total_customers,
           count(DISTINCT (customer_id, basket_id)) AS total_baskets,
           count(DISTINCT week_id) AS total_weeks, count(DISTINCT store_id) AS total_stores
    FROM ({ACCEPTED_LINES})"""

_TAGGED_SELECT = (
    "SELECT 1::BIGINT AS model_id, 'files' AS model_desc, * EXCLUDE (model_id) FROM"
)
EXTRACT_PRODUCTS = counts_sql(ACCEPTED_LINES, f"{_TAGGED_SELECT} products")

COUNT_MODEL_FROM_FILES = counts_sql(ACCEPTED_LINES, f"{_TAGGED_SELECT} pairs")

SCORE_STORED_MODELS = STORED_SCORES

SCORE_SALES_END_TO_END = f"SELECT * EXCLUDE (model_id) FROM ({YEAR_SCORES})"

RESUME_STOPPED_RUN = counts_sql(
    LINES,
    f"""
    SELECT output_name, n_rows, coalesce(control_sum, 0)::BIGINT AS control_sum,
           output_name <> 'scores' AS reused
    FROM (SELECT 'lines' AS output_name, count(*) AS n_rows, sum(week_id) AS control_sum
          FROM counted
          UNION ALL SELECT 'totals', 1, sum(total_baskets) FROM totals
          UNION ALL SELECT 'products', count(*), sum(customer_count) FROM products
          UNION ALL SELECT 'pairs', count(*), sum(customers_both) FROM pairs
          UNION ALL SELECT 'scores', count(*), sum(similarity_index + role_index)
          FROM ({mirrored_pairs_sql(scored_pairs_sql(""))}))""",
)

_ORDER_LINES = lines_sql(
    """
    SELECT l_suppkey AS store_id, l_partkey AS product_id, o_custkey AS customer_id,
           o_orderkey AS basket_id,
           floor((o_orderdate::DATE - DATE '1970-01-05') / 7)::BIGINT AS week_id
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey WHERE o_orderdate IS NOT NULL"""
)
_BRAND_LINES = f"""
    SELECT l.* REPLACE (p_brand AS product_id)
    FROM ({_ORDER_LINES}) l JOIN part ON p_partkey = l.product_id WHERE p_brand IS NOT NULL"""
SCORE_ORDER_BRANDS = f"""
    SELECT product_a AS brand_a, product_b AS brand_b, {MEASURES}
    FROM ({mirrored_pairs_sql(pairs_from_lines_sql(_BRAND_LINES))})"""
