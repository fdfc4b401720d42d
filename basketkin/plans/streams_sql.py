"""DuckDB SQL equivalents of the final tables produced by `streams`."""

from basketkin.plans.counts_sql import PROFILES
from basketkin.plans.inputs_sql import (
    DATED_SALES,
    EXTRACT_LINES,
    YEAR_COMPLEMENT_LISTS,
    counts_sql,
)

STREAM_LOAD_PURCHASE_FILES = f"""
    SELECT file_name, line_no, if(good, 'loaded', 'quarantined') AS status,
           store_id, product_id, customer_id, basket_id, week_id
    FROM ({EXTRACT_LINES}) WHERE line_no <> 1"""

_VALID_LINES = f"SELECT * FROM ({EXTRACT_LINES}) WHERE line_no <> 1 AND good"
STREAM_PAIR_COUNTS = counts_sql(_VALID_LINES, "SELECT * EXCLUDE (model_id) FROM pairs")

STREAM_CUSTOMER_PROFILES = counts_sql(_VALID_LINES, PROFILES)

STREAM_BASKET_ASSEMBLY = f"""
    SELECT basket_id, max(customer_id) AS customer_id, max(store_id) AS store_id,
           min(week_id) AS first_week, list(DISTINCT product_id ORDER BY product_id) AS products,
           max(load_date) AS last_loaded_on
    FROM ({DATED_SALES}) GROUP BY basket_id"""

STREAM_WEEKLY_PRODUCT_COUNTS = f"""
    SELECT week_id, product_id, count(DISTINCT basket_id) AS basket_count,
           count(DISTINCT store_id) AS store_count
    FROM ({DATED_SALES}) GROUP BY ALL"""

STREAM_BASKET_OFFERS = f"""
    SELECT s.ss_ticket_number AS basket_id, product_b AS offered_product,
           product_a AS trigger_product, role_index
    FROM store_sales s JOIN ({YEAR_COMPLEMENT_LISTS}) ON product_a = s.ss_item_sk
    ANTI JOIN store_sales held
        ON held.ss_ticket_number = s.ss_ticket_number AND held.ss_item_sk = product_b
    QUALIFY row_number() OVER (
        PARTITION BY basket_id ORDER BY role_index DESC, product_b, product_a) = 1"""

STREAM_FEED_QUALITY = """
    SELECT ss_loaded_at::DATE AS load_date, count(*) AS n_lines,
           count(*) - count(ss_customer_sk) AS no_customer,
           count(*) - count(ss_store_sk) AS no_store, count(*) - count(d_date) AS no_date,
           count(*) FILTER (ss_loaded_at::DATE - d_date > 2) AS late_lines,
           max(ss_loaded_at::DATE - d_date)::INT AS max_delay_days
    FROM store_sales LEFT JOIN date_dim ON ss_sold_date_sk = d_date_sk GROUP BY 1"""
