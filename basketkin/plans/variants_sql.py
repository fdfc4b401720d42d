"""DuckDB SQL equivalents of the `variants` jobs."""

from basketkin.plans.audits_sql import OUTSIZED_CUSTOMERS
from basketkin.plans.inputs_sql import (
    DATED_SALES,
    IS_COMPLEMENT,
    IS_SUBSTITUTE,
    LINES,
    MEASURES,
    RELATION,
    WINDOW,
    YEAR_PAIRS,
    lines_sql,
    mirrored_pairs_sql,
    pairs_from_lines_sql,
)

_LEVEL_LINES = f"""
    SELECT grain, l.* REPLACE (entity AS product_id)
    FROM ({LINES}) l
    JOIN (SELECT product_id, unnest(['brand', 'section', 'category', 'department']) AS grain,
                 unnest([brand_name, section_name, category_name, department_name]) AS entity
          FROM product_dim) USING (product_id)
    WHERE entity IS NOT NULL"""
SCORE_PRODUCT_LEVELS = f"""
    SELECT model_id AS grain, product_a AS name_a, product_b AS name_b, {MEASURES}
    FROM ({mirrored_pairs_sql(pairs_from_lines_sql(_LEVEL_LINES, "grain"))})"""


def _scores_by_scope_sql(scope_col: str, dim_table: str, join_key: str) -> str:
    lines = f"SELECT * FROM ({LINES}) JOIN {dim_table} USING ({join_key}) WHERE {scope_col} IS NOT NULL"
    return f"SELECT * RENAME (model_id AS {scope_col}) FROM ({mirrored_pairs_sql(pairs_from_lines_sql(lines, scope_col))})"


SCORE_WITHIN_DEPARTMENTS = _scores_by_scope_sql(
    "department_name", "product_dim", "product_id"
)

SCORE_MODELS_BY_REGION = _scores_by_scope_sql("region_name", "store_dim", "store_id")

_CARD_LINES = lines_sql(f"""
    SELECT d.* REPLACE (card AS customer_id)
    FROM ({DATED_SALES}) d
    LEFT JOIN (SELECT ticket_number, max(nullif(card_token, '')) AS card
               FROM basket_payments GROUP BY ALL) ON ticket_number = basket_id""")
SCORE_CARD_LINKED_CUSTOMERS = f"""
    SELECT * EXCLUDE (model_id) FROM ({mirrored_pairs_sql(pairs_from_lines_sql(_CARD_LINES))})"""

LINK_HOUSEHOLDS = """
    WITH RECURSIVE tickets AS (
        SELECT ss_ticket_number AS ticket_number, max(ss_customer_sk) AS customer_id
        FROM store_sales WHERE ss_customer_sk IS NOT NULL GROUP BY ALL),
    uses AS (
        SELECT * FROM (SELECT DISTINCT customer_id, card_token
                       FROM tickets JOIN basket_payments USING (ticket_number)
                       WHERE card_token <> '')
        QUALIFY count(*) OVER (PARTITION BY customer_id) <= 20),
    reached(customer_id, other) AS (
        SELECT DISTINCT customer_id, customer_id FROM tickets
        UNION
        SELECT r.customer_id, b.customer_id
        FROM reached r JOIN uses a ON a.customer_id = r.other JOIN uses b USING (card_token))
    SELECT customer_id, min(other) AS household_id, count(*) AS household_size
    FROM reached GROUP BY customer_id"""

_HOUSEHOLD_LINES = f"""
    SELECT l.* REPLACE (coalesce(household_id, l.customer_id) AS customer_id)
    FROM ({LINES}) l LEFT JOIN ({LINK_HOUSEHOLDS}) USING (customer_id)"""
SCORE_HOUSEHOLD_CUSTOMERS = f"""
    SELECT * EXCLUDE (model_id) FROM ({mirrored_pairs_sql(pairs_from_lines_sql(_HOUSEHOLD_LINES))})"""

_NON_OUTLIER_LINES = (
    f"SELECT * FROM ({LINES}) ANTI JOIN ({OUTSIZED_CUSTOMERS}) USING (customer_id)"
)
SCORE_WITHOUT_OUTSIZED_CUSTOMERS = f"""
    SELECT product_a, product_b, a.similarity_index, a.role_index,
           o.similarity_index AS similarity_without, o.role_index AS role_without
    FROM ({YEAR_PAIRS}) a LEFT JOIN ({pairs_from_lines_sql(_NON_OUTLIER_LINES)}) o USING (product_a, product_b)
    WHERE a.similarity_index IS DISTINCT FROM o.similarity_index OR a.role_index <> o.role_index"""

_QUARTER = f"(week_id - (SELECT start_week FROM ({WINDOW}))) // 13"
SEASONAL_SCORE_STABILITY = f"""
    SELECT product_a, product_b, count(*)::INT AS quarters_scored,
           min(similarity_index) AS min_similarity, max(similarity_index) AS max_similarity,
           (count(*) FILTER ({IS_COMPLEMENT}))::INT AS complement_quarters,
           (count(*) FILTER ({IS_SUBSTITUTE}))::INT AS substitute_quarters
    FROM ({pairs_from_lines_sql(LINES, _QUARTER)}) WHERE similarity_index >= 0
    GROUP BY product_a, product_b HAVING count(*) >= 2"""

_ONLINE_LINES = f"""
    SELECT * FROM ({LINES}) JOIN store_dim USING (store_id) WHERE store_format = 'online'"""
ONLINE_VERSUS_ALL_CHANNELS = f"""
    SELECT a.label AS relation_all, coalesce(o.label, 'absent') AS relation_online,
           count(*) AS n_pairs
    FROM (SELECT *, {RELATION} AS label FROM ({YEAR_PAIRS})) a
    LEFT JOIN (SELECT *, {RELATION} AS label FROM ({pairs_from_lines_sql(_ONLINE_LINES)})) o
        USING (product_a, product_b)
    GROUP BY ALL"""
