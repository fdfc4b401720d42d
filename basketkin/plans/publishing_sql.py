"""DuckDB reference queries for the `publishing` jobs."""

from basketkin.plans.inputs_sql import STORED_SCORES
from basketkin.plans.reports_sql import PAIR_EXPECTATIONS_AND_FLAGS

PUBLISH_NAMED_TABLES = f"""
    SELECT table_name, model_id, count(*) AS n_rows, sum(control)::BIGINT AS control_sum
    FROM (SELECT 'totals' AS table_name, model_id, total_baskets AS control FROM model_totals
          UNION ALL SELECT 'products', model_id, customer_count FROM model_products
          UNION ALL SELECT 'pairs', model_id, customers_both FROM model_pairs
          UNION ALL SELECT 'scores', model_id, similarity_index + role_index FROM ({STORED_SCORES}))
    GROUP BY ALL"""

SCORE_COUNTS_IN_SQL = f"""
    SELECT s.*, w.* EXCLUDE (model_id, product_a, product_b)
    FROM ({STORED_SCORES}) s JOIN ({PAIR_EXPECTATIONS_AND_FLAGS}) w
        ON w.model_id = s.model_id AND w.product_a = least(s.product_a, s.product_b)
           AND w.product_b = greatest(s.product_a, s.product_b)"""
