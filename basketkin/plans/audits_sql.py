"""DuckDB reference queries for the `audits` jobs."""

from basketkin.plans.inputs_sql import (
    DATED_SALES,
    EXTRACT_LINES,
    LINES,
    STORED_PAIRS,
    WINDOW,
)

VALIDATE_SALES = """
    WITH baskets AS (
        SELECT count(DISTINCT ss_customer_sk) AS customers, count(DISTINCT ss_store_sk) AS stores,
               count(DISTINCT d_week_seq) AS weeks
        FROM store_sales LEFT JOIN date_dim ON ss_sold_date_sk = d_date_sk
        GROUP BY ss_ticket_number)
    SELECT 'null_customer' AS check_name, count(*) AS violations
        FROM store_sales WHERE ss_customer_sk IS NULL
    UNION ALL SELECT 'null_store', count(*) FROM store_sales WHERE ss_store_sk IS NULL
    UNION ALL SELECT 'null_date', count(*) FROM store_sales WHERE ss_sold_date_sk IS NULL
    UNION ALL SELECT 'unknown_date', count(ss_sold_date_sk)
        FROM store_sales ANTI JOIN date_dim ON ss_sold_date_sk = d_date_sk
    UNION ALL SELECT 'unknown_product', count(ss_item_sk)
        FROM store_sales ANTI JOIN product_dim ON ss_item_sk = product_id
    UNION ALL SELECT 'unknown_store', count(ss_store_sk)
        FROM store_sales ANTI JOIN store_dim ON ss_store_sk = store_id
    UNION ALL SELECT 'repeated_row', count(*) FROM (
        FROM store_sales EXCEPT ALL SELECT DISTINCT * FROM store_sales)
    UNION ALL SELECT 'basket_without_customer', count(*) FROM baskets WHERE customers = 0
    UNION ALL SELECT 'basket_without_store', count(*) FROM baskets WHERE stores = 0
    UNION ALL SELECT 'basket_many_customers', count(*) FROM baskets WHERE customers > 1
    UNION ALL SELECT 'basket_many_stores', count(*) FROM baskets WHERE stores > 1
    UNION ALL SELECT 'basket_many_weeks', count(*) FROM baskets WHERE weeks > 1"""

SALES_DROP_FUNNEL = f"""
    WITH labelled AS (
        SELECT ss_ticket_number AS basket_id, d_week_seq AS week_id,
               CASE WHEN d_week_seq IS NULL THEN 'no_date'
                    WHEN customers = 0 THEN 'no_customer'
                    WHEN stores = 0 THEN 'no_store'
                    WHEN d_week_seq < (SELECT start_week FROM ({WINDOW})) THEN 'before_window'
                    WHEN d_week_seq > (SELECT end_week FROM ({WINDOW})) THEN 'after_window'
                    ELSE 'kept' END AS outcome
        FROM store_sales LEFT JOIN date_dim ON ss_sold_date_sk = d_date_sk
        LEFT JOIN (SELECT basket_id, count(customer_id) AS customers, count(store_id) AS stores
                   FROM ({DATED_SALES}) GROUP BY ALL) b ON b.basket_id = ss_ticket_number)
    SELECT outcome, count(basket_id) AS n_lines, count(DISTINCT basket_id) AS n_baskets,
           min(week_id) AS first_week, max(week_id) AS last_week
    FROM (VALUES ('no_date'), ('no_customer'), ('no_store'), ('before_window'), ('after_window'),
                 ('kept')) outcomes(outcome)
    LEFT JOIN labelled USING (outcome) GROUP BY outcome"""

CONFLICTING_BASKETS = f"""
    SELECT basket_id, count(DISTINCT d.customer_id) AS n_customers,
           count(DISTINCT d.store_id) AS n_stores, count(DISTINCT week_id) AS n_weeks,
           max(d.customer_id) AS customer_id, max(d.store_id) AS store_id, count(*) AS n_lines,
           count(*) FILTER (moved) AS lines_reassigned
    FROM (SELECT *, customer_id < max(customer_id) OVER (PARTITION BY basket_id)
                    OR store_id < max(store_id) OVER (PARTITION BY basket_id) AS moved
          FROM ({DATED_SALES})) d
    GROUP BY basket_id HAVING greatest(n_customers, n_stores, n_weeks) > 1"""

AUDIT_PURCHASE_FILES = f"""
    SELECT file_name, count(*) FILTER (is_data) AS data_lines,
           count(*) FILTER (is_data AND NOT good) AS bad_lines,
           min(line_no) FILTER (is_data AND NOT good) AS first_bad_line,
           count(*) FILTER (NOT is_data AND NOT good) = 0 AS header_missing,
           count(*) FILTER (is_data AND good AND triple < previous) AS order_breaks,
           bad_lines = 0 AS accepted
    FROM (SELECT *, line_no <> 1 AS is_data, [customer_id, basket_id, product_id] AS triple,
                 lag(triple) OVER (PARTITION BY file_name, is_data, good ORDER BY line_no)
                     AS previous
          FROM ({EXTRACT_LINES}))
    GROUP BY file_name"""

AUDIT_STORED_COUNTS = """
    WITH facts AS (
        SELECT model_id, 'totals' AS kind FROM model_totals
        UNION ALL BY NAME
        SELECT model_id, 'product' AS kind,
               least(customer_count, basket_count, week_count, store_count) < 0
               OR customer_count > basket_count OR customer_count > total_customers
               OR basket_count > total_baskets OR week_count > total_weeks
               OR store_count > total_stores AS bad
        FROM model_products LEFT JOIN model_totals USING (model_id)
        UNION ALL BY NAME
        SELECT p.model_id,
               if(a.product_id IS NULL OR b.product_id IS NULL, 'orphan', 'pair') AS kind,
               product_a >= product_b OR customers_both < 1
               OR least(baskets_any, baskets_both, stores_both, weeks_both) < 0
               OR customers_both > least(baskets_a, baskets_b, a.customer_count, b.customer_count)
               OR baskets_both > least(baskets_a, baskets_b)
               OR baskets_a::HUGEINT + baskets_b - baskets_both > baskets_any
               OR stores_both > least(a.store_count, b.store_count)
               OR weeks_both > least(a.week_count, b.week_count) AS bad
        FROM model_pairs p
        LEFT JOIN model_products a ON a.model_id = p.model_id AND a.product_id = product_a
        LEFT JOIN model_products b ON b.model_id = p.model_id AND b.product_id = product_b)
    SELECT model_id, bool_or(kind = 'totals') AS has_totals,
           count(*) FILTER (kind = 'product') AS product_rows,
           count(*) FILTER (kind IN ('pair', 'orphan')) AS pair_rows,
           count(*) FILTER (kind = 'product' AND bad) AS bad_products,
           count(*) FILTER (kind = 'orphan') AS orphan_pairs,
           count(*) FILTER (kind = 'pair' AND bad) AS bad_pairs
    FROM facts GROUP BY model_id"""

SCORING_ROW_COUNTS = f"""
    SELECT model_id, count(*) AS pairs_read, count(*) - count(role_index) AS pairs_skipped,
           2 * count(role_index) AS final_rows,
           count(*) FILTER (similarity_index >= 0) AS similarity_scored,
           count(*) FILTER (similarity_index = -1) AS similarity_thin,
           count(*) FILTER (similarity_index = -2) AS similarity_no_store,
           count(*) FILTER (role_index >= 0) AS role_scored,
           count(*) FILTER (role_index = -1) AS role_thin,
           count(*) FILTER (role_index = -2) AS role_no_store,
           count(*) FILTER (role_index = -3) AS role_no_week,
           count(*) FILTER (role_index = -4) AS role_few_customers
    FROM model_pairs LEFT JOIN ({STORED_PAIRS}) USING (model_id, product_a, product_b)
    GROUP BY model_id"""

OUTSIZED_CUSTOMERS = f"""
    SELECT *, n_baskets / sum(n_baskets) OVER () AS basket_share,
           n_pairs / nullif(sum(n_pairs) OVER (), 0) AS pair_share
    FROM (SELECT customer_id, count(DISTINCT basket_id) AS n_baskets,
                 count(DISTINCT product_id) AS n_products,
                 n_products * (n_products - 1) // 2 AS n_pairs
          FROM ({LINES}) GROUP BY customer_id)
    QUALIFY n_baskets * count(*) OVER () > 10 * sum(n_baskets) OVER ()
         OR n_products * count(*) OVER () > 5 * sum(n_products) OVER ()"""
