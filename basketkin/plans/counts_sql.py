"""DuckDB reference queries for the `counts` jobs."""

from basketkin.plans.inputs_sql import LINES, WINDOW, counts_sql

TOTAL_COUNTS = f"""
    SELECT (SELECT start_week FROM ({WINDOW})) AS start_week,
           (SELECT end_week FROM ({WINDOW})) AS end_week,
           count(DISTINCT customer_id) AS total_customers,
           count(DISTINCT basket_id) AS total_baskets,
           count(DISTINCT week_id) AS total_weeks, count(DISTINCT store_id) AS total_stores
    FROM ({LINES})"""

CATALOG_PRODUCT_COUNTS = f"""
    SELECT product_id, bool_or(d.product_id IS NOT NULL) AS in_catalog,
           count(DISTINCT customer_id) AS customer_count,
           count(DISTINCT basket_id) AS basket_count,
           count(DISTINCT week_id) AS week_count, count(DISTINCT store_id) AS store_count
    FROM product_dim d FULL JOIN ({LINES}) USING (product_id) GROUP BY 1"""

PROFILES = """
    SELECT customer_id, s.baskets AS n_baskets,
           list({'product_id': product_id, 'n_baskets': b.baskets} ORDER BY product_id) AS products
    FROM bought b JOIN shoppers s USING (customer_id) GROUP BY 1, 2"""
CUSTOMER_PROFILES = counts_sql(LINES, PROFILES)

PRODUCT_PRESENCE = f"""
    SELECT product_id, list(DISTINCT week_id ORDER BY week_id) AS weeks,
           list(DISTINCT store_id ORDER BY store_id) AS stores
    FROM ({LINES}) GROUP BY product_id"""

SHARED_PRESENCE = counts_sql(
    LINES,
    "SELECT product_a, product_b, customers_both, stores_both, weeks_both FROM pairs",
)

BASKET_PAIR_COUNTS = f"""
    WITH lines AS (SELECT DISTINCT customer_id, basket_id, product_id FROM ({LINES}))
    SELECT a.product_id AS product_a, b.product_id AS product_b,
           count(DISTINCT basket_id) AS baskets_both,
           count(DISTINCT a.customer_id) AS customers_together
    FROM lines a JOIN lines b USING (basket_id) WHERE a.product_id < b.product_id GROUP BY ALL"""

SHELF_NEIGHBOURS = counts_sql(
    LINES,
    """,
    shelves AS (SELECT * FROM (SELECT DISTINCT store_id, product_id FROM counted)
                JOIN products USING (product_id) JOIN totals USING (model_id))
    SELECT a.product_id AS product_a, b.product_id AS product_b, a.total_customers,
           a.customer_count AS customers_a, b.customer_count AS customers_b,
           least(a.store_count, b.store_count) AS fewer_stores,
           coalesce(c.customers_both, 0) AS customers_both, count(*) AS stores_both
    FROM shelves a JOIN shelves b USING (store_id)
    LEFT JOIN common c ON c.product_a = a.product_id AND c.product_b = b.product_id
    WHERE a.product_id < b.product_id GROUP BY ALL""",
)

ABSENT_EXPECTED_PAIRS = f"""
    SELECT product_a, product_b, customers_a, customers_b, stores_both,
           customers_a * customers_b / total_customers * stores_both / fewer_stores
               AS expected_customers
    FROM ({SHELF_NEIGHBOURS})
    WHERE customers_both = 0
      AND customers_a::HUGEINT * customers_b * stores_both > 5 * total_customers * fewer_stores"""
