"""DuckDB SQL equivalents of the jobs in `selling`."""

from basketkin.plans.inputs_sql import (
    DATED_SALES,
    DELISTED,
    LINES,
    STORED_SCORES,
    STORED_SUBSTITUTES,
    YEAR_COMPLEMENT_LISTS,
    YEAR_SUBSTITUTES,
    complement_lists_sql,
    lines_sql,
)

TOP_COMPLEMENTS = complement_lists_sql(STORED_SCORES)

TOP_SUBSTITUTES = f"""
    SELECT model_id, product_a, product_b,
           (row_number() OVER (PARTITION BY model_id, product_a
                ORDER BY similarity_index DESC, role_index, product_b))::INT AS rank,
           similarity_index, role_index
    FROM ({STORED_SUBSTITUTES}) WHERE product_b NOT IN ({DELISTED}) QUALIFY rank <= 5"""

CUSTOMER_RECOMMENDATIONS = f"""
    WITH owned AS (SELECT DISTINCT customer_id, product_id FROM ({LINES})),
    listed AS (
        SELECT customer_id, product_b AS product_id, sum(role_index)::BIGINT AS score,
               count(*) AS n_sources
        FROM owned o JOIN ({YEAR_COMPLEMENT_LISTS}) ON product_a = o.product_id GROUP BY 1, 2)
    SELECT customer_id, product_id,
           (row_number() OVER (
               PARTITION BY customer_id ORDER BY score DESC, product_id))::INT AS rank,
           score, n_sources
    FROM listed ANTI JOIN owned USING (customer_id, product_id) QUALIFY rank <= 5"""

CROSS_SELL_HIT_RATE = f"""
    WITH lists AS ({YEAR_COMPLEMENT_LISTS}),
    baskets AS (
        SELECT basket_id, list(DISTINCT product_id) AS held
        FROM ({lines_sql(DATED_SALES, "week_id > earliest + 52")}) GROUP BY basket_id),
    trials AS (
        SELECT count(rank) > 0 AS has_list,
               min(rank) FILTER (list_contains(held, product_b)) AS first_hit
        FROM (SELECT *, unnest(held) AS product_a FROM baskets WHERE len(held) > 1)
        LEFT JOIN lists USING (product_a) GROUP BY basket_id, product_a)
    SELECT *, hits / nullif(cases, 0) AS hit_rate
    FROM (SELECT depth::INT AS k, (SELECT count(*) FROM trials) AS cases,
                 (SELECT count(*) FROM trials WHERE has_list) AS covered,
                 (SELECT count(*) FROM trials WHERE first_hit <= depth) AS hits
          FROM generate_series(1, 10) depths(depth))"""

STOCK_OUT_REPLACEMENTS = f"""
    WITH reports AS (
        SELECT DISTINCT * FROM stock_outs WHERE ended_at IS NULL OR ended_at > started_at),
    candidates AS (
        SELECT outage_id, product_b, similarity_index, role_index
        FROM reports r JOIN ({YEAR_SUBSTITUTES}) ON product_a = r.product_id
        SEMI JOIN ({LINES}) l ON l.store_id = r.store_id AND l.product_id = product_b
        ANTI JOIN reports o ON o.store_id = r.store_id AND o.product_id = product_b
            AND o.started_at <= r.started_at
            AND coalesce(o.ended_at, 'infinity') > r.started_at)
    SELECT outage_id, store_id, product_id, count(product_b) AS n_candidates,
           first(product_b ORDER BY similarity_index DESC, role_index, product_b) AS replacement_id
    FROM reports LEFT JOIN candidates USING (outage_id) GROUP BY 1, 2, 3"""
