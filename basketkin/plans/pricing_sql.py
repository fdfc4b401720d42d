"""DuckDB reference queries for the `pricing` jobs."""

from basketkin.plans.inputs_sql import (
    DATED_SALES,
    IS_COMPLEMENT,
    LINES,
    WINDOW,
    YEAR_PAIRS,
    YEAR_SCORES,
    YEAR_SUBSTITUTES,
    scored_pairs_sql,
)

_FIRST_WEEK = f"(SELECT start_week FROM ({WINDOW}))"
_LAST_WEEK = f"(SELECT end_week FROM ({WINDOW}))"
_YEAR_COMPLEMENTS = f"SELECT * FROM ({YEAR_SCORES}) WHERE {IS_COMPLEMENT}"
_PRICE_CUTS = f"""
    SELECT DISTINCT product_id, start_week, end_week, 2 * start_week - end_week - 1 AS base_week
    FROM promotions WHERE mechanic = 'price_cut' AND end_week >= start_week
        AND base_week >= {_FIRST_WEEK} AND end_week <= {_LAST_WEEK}"""
_WEEKLY_DEMAND = f"""
    SELECT product_id, week_id, min(price) FILTER (price > 0) AS lowest,
           count(DISTINCT basket_id) AS demand
    FROM ({DATED_SALES}) WHERE week_id BETWEEN {_FIRST_WEEK} AND {_LAST_WEEK} GROUP BY ALL"""
_WEEKLY_REVENUE = f"""
    SELECT ss_item_sk AS product_id, d_week_seq AS week_id,
           coalesce(sum(100 * ss_quantity::HUGEINT * ss_sales_price), 0)::BIGINT AS cents
    FROM (SELECT DISTINCT * EXCLUDE (ss_loaded_at) FROM store_sales)
    JOIN date_dim ON ss_sold_date_sk = d_date_sk
    WHERE d_week_seq BETWEEN {_FIRST_WEEK} AND {_LAST_WEEK} GROUP BY ALL"""


def _partner_baskets_sql(partners_query: str, partner_alias: str) -> str:
    return f"""
    SELECT c.product_id, start_week, end_week, product_b AS {partner_alias},
           count(DISTINCT basket_id) FILTER (week_id BETWEEN base_week AND start_week - 1)
               AS baskets_before,
           count(DISTINCT basket_id) FILTER (week_id BETWEEN start_week AND end_week)
               AS baskets_during,
           baskets_during / nullif(baskets_before, 0) AS basket_ratio
    FROM ({_PRICE_CUTS}) c JOIN ({partners_query}) ON product_a = c.product_id
    LEFT JOIN ({LINES}) l ON l.product_id = product_b GROUP BY 1, 2, 3, 4"""


PROMOTION_CANNIBALISATION = _partner_baskets_sql(YEAR_SUBSTITUTES, "substitute_id")

PROMOTION_HALO = _partner_baskets_sql(_YEAR_COMPLEMENTS, "complement_id")

PROMOTION_NET_REVENUE = f"""
    WITH partners AS (
        SELECT product_a, product_b, 'substitute' AS kind FROM ({YEAR_SUBSTITUTES})
        UNION SELECT product_a, product_b, 'complement' FROM ({_YEAR_COMPLEMENTS})
        UNION SELECT product_id, product_id, 'own' FROM promotions),
    changes AS (
        SELECT c.*, product_b, kind,
               CASE WHEN week_id BETWEEN start_week AND end_week THEN cents
                    WHEN week_id BETWEEN base_week AND start_week THEN -cents ELSE 0 END AS change
        FROM ({_PRICE_CUTS}) c JOIN partners ON product_a = c.product_id
        LEFT JOIN ({_WEEKLY_REVENUE}) r ON r.product_id = product_b)
    SELECT product_id, start_week, end_week,
           count(DISTINCT product_b) FILTER (kind = 'substitute') AS n_substitutes,
           count(DISTINCT product_b) FILTER (kind = 'complement') AS n_complements,
           sum(if(kind = 'own', change, 0))::BIGINT AS own_change_cents,
           sum(if(kind = 'substitute', change, 0))::BIGINT AS substitute_change_cents,
           sum(if(kind = 'complement', change, 0))::BIGINT AS complement_change_cents,
           sum(change)::BIGINT AS net_change_cents
    FROM changes GROUP BY ALL"""

# Treat each linked pair as a separate model, counted from all lines outside its promotion weeks.
ROLE_OUTSIDE_LINK_PROMOTIONS = f"""
    WITH offered AS (
        SELECT promo_id, product_id, unnest(generate_series(
                   greatest(start_week, {_FIRST_WEEK}), least(end_week, {_LAST_WEEK}))) AS week_id
        FROM promotions WHERE mechanic = 'link_save'),
    links AS MATERIALIZED (
        SELECT row_number() OVER () AS model_id, product_a, product_b, weeks, role_index
        FROM (SELECT a.product_id AS product_a, b.product_id AS product_b,
                     list(DISTINCT week_id) AS weeks
              FROM offered a JOIN offered b USING (promo_id, week_id) GROUP BY ALL)
        JOIN ({YEAR_PAIRS}) USING (product_a, product_b)),
    rest AS MATERIALIZED (
        SELECT model_id, product_a, product_b, l.*
        FROM links JOIN ({LINES}) l ON NOT list_contains(weeks, week_id)),
    rest_totals AS (
        SELECT model_id, count(DISTINCT customer_id) AS total_customers, 0 AS total_baskets,
               0 AS total_weeks, 0 AS total_stores
        FROM rest GROUP BY model_id),
    rest_products AS (
        SELECT model_id, product_id, list(DISTINCT basket_id) AS baskets,
               list(DISTINCT week_id) AS weeks, list(DISTINCT store_id) AS stores,
               count(DISTINCT customer_id) AS customer_count, len(baskets) AS basket_count,
               len(weeks) AS week_count, len(stores) AS store_count
        FROM rest WHERE product_id IN (product_a, product_b) GROUP BY 1, 2),
    shoppers AS (
        SELECT model_id, product_a, product_b, count(DISTINCT basket_id) AS n_any,
               count(DISTINCT basket_id) FILTER (product_id = product_a) AS n_a,
               count(DISTINCT basket_id) FILTER (product_id = product_b) AS n_b
        FROM rest GROUP BY 1, 2, 3, customer_id HAVING n_a > 0 AND n_b > 0),
    rest_pairs AS (
        SELECT s.*, len(list_intersect(a.baskets, b.baskets)) AS baskets_both,
               len(list_intersect(a.stores, b.stores)) AS stores_both,
               len(list_intersect(a.weeks, b.weeks)) AS weeks_both
        FROM (SELECT model_id, product_a, product_b, count(*) AS customers_both,
                     sum(n_any) AS baskets_any, sum(n_a) AS baskets_a, sum(n_b) AS baskets_b
              FROM shoppers GROUP BY ALL) s
        JOIN rest_products a ON a.model_id = s.model_id AND a.product_id = product_a
        JOIN rest_products b ON b.model_id = s.model_id AND b.product_id = product_b)
    SELECT k.product_a, k.product_b, len(weeks) AS linked_weeks, k.role_index,
           o.role_index AS role_outside
    FROM links k LEFT JOIN ({scored_pairs_sql("rest_")}) o USING (model_id)"""

CROSS_PRICE_ELASTICITY = f"""
    WITH weekly AS ({_WEEKLY_DEMAND})
    SELECT product_a, product_b, n_weeks, if(abs(slope) < 0.000001, 0, slope) AS elasticity
    FROM (SELECT product_a, product_b, count(*) AS n_weeks,
                 regr_slope(ln(b.demand), ln(a.lowest)) AS slope
          FROM ({YEAR_SUBSTITUTES})
          JOIN weekly a ON a.product_id = product_a AND a.lowest IS NOT NULL
          JOIN weekly b ON b.product_id = product_b AND b.week_id = a.week_id
          GROUP BY 1, 2 HAVING count(*) >= 10 AND count(DISTINCT a.lowest) > 1)"""

OWN_PRICE_ELASTICITY = f"""
    SELECT product_id, n_weeks, if(abs(slope) < 0.000001, 0, slope) AS elasticity
    FROM (SELECT product_id, count(*) AS n_weeks, regr_slope(ln(demand), ln(lowest)) AS slope
          FROM ({_WEEKLY_DEMAND}) WHERE lowest IS NOT NULL
          GROUP BY 1 HAVING count(*) >= 10 AND count(DISTINCT lowest) > 1)"""

PRICE_RISE_IMPACT = f"""
    WITH revenue AS (
        SELECT product_id, sum(cents)::BIGINT AS revenue_cents FROM ({_WEEKLY_REVENUE}) GROUP BY 1),
    changes AS (
        SELECT o.product_id, o.elasticity, a.revenue_cents, count(product_b) AS n_substitutes,
               (1 + o.elasticity) * a.revenue_cents / 100 AS own,
               coalesce(sum(x.elasticity * b.revenue_cents / 100), 0) AS switched
        FROM ({OWN_PRICE_ELASTICITY}) o JOIN revenue a USING (product_id)
        LEFT JOIN ({CROSS_PRICE_ELASTICITY}) x ON product_a = o.product_id
        LEFT JOIN revenue b ON b.product_id = product_b GROUP BY 1, 2, 3)
    SELECT * EXCLUDE (own, switched), if(abs(own) < 0.0001, 0, own) AS own_change_cents,
           if(abs(switched) < 0.0001, 0, switched) AS substitute_change_cents,
           if(abs(own + switched) < 0.0001, 0, own + switched) AS net_change_cents
    FROM changes"""
