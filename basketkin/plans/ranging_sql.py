"""DuckDB reference queries for the `ranging` jobs."""

from basketkin.plans.inputs_sql import (
    DELISTED,
    LINES,
    STORED_SUBSTITUTES,
    WINDOW,
    YEAR_SCORES,
    YEAR_SUBSTITUTES,
)

SWITCHING_SHARES = f"""
    SELECT model_id, product_a, product_b, (similarity_index - 100) * (100 - role_index) AS weight,
           weight / sum(weight) OVER (PARTITION BY model_id, product_a) AS share
    FROM ({STORED_SUBSTITUTES})"""

DELISTING_DEMAND_TRANSFER = f"""
    SELECT p.model_id, product_id, basket_count, count(product_b) AS kept_substitutes,
           coalesce(sum(share), 0) AS retained_share,
           basket_count * retained_share AS baskets_retained,
           first(product_b ORDER BY weight DESC, product_b) AS main_receiver
    FROM model_products p
    LEFT JOIN (SELECT * FROM ({SWITCHING_SHARES}) WHERE product_b NOT IN ({DELISTED})) s
        ON s.model_id = p.model_id AND product_a = product_id
    WHERE basket_count > 0 AND product_id IN ({DELISTED}) GROUP BY 1, 2, 3"""

CASCADING_DEMAND_TRANSFER = f"""
    WITH RECURSIVE moves AS (SELECT * FROM ({SWITCHING_SHARES}) WHERE product_a IN ({DELISTED})),
    demand(step, model_id, product_id, baskets) AS (
        SELECT 0, model_id, product_id, basket_count::DOUBLE FROM model_products
        UNION ALL
        SELECT step + 1, d.model_id, coalesce(product_b, product_id),
               sum(baskets * coalesce(share, 1))
        FROM demand d LEFT JOIN moves m ON m.model_id = d.model_id AND product_a = product_id
        WHERE step < 10 GROUP BY 1, 2, 3)
    SELECT model_id, product_id, coalesce(delist_planned, false) AS delisted,
           basket_count AS baskets_before, if(delisted, 0, baskets) AS baskets_after,
           if(delisted, coalesce(baskets, 0), 0) AS baskets_lost
    FROM model_products LEFT JOIN product_dim USING (product_id)
    LEFT JOIN (SELECT * FROM demand WHERE step = 10) USING (model_id, product_id)"""

BRAND_SWITCHING_MATRIX = f"""
    SELECT *, baskets_moved
               / nullif(sum(baskets_moved) OVER (PARTITION BY model_id, from_brand), 0) AS share
    FROM (SELECT s.model_id, a.brand_name AS from_brand, b.brand_name AS to_brand,
                 count(*) AS n_pairs, sum(share * basket_count) AS baskets_moved
          FROM ({SWITCHING_SHARES}) s
          JOIN model_products p ON p.model_id = s.model_id AND p.product_id = product_a
          JOIN product_dim a ON a.product_id = product_a AND a.brand_name IS NOT NULL
          JOIN product_dim b ON b.product_id = product_b AND b.brand_name IS NOT NULL
          GROUP BY ALL)"""

OBSERVED_SWITCHING = f"""
    WITH visits AS (
        SELECT customer_id, section_name, basket_id, min(product_id) AS product_id,
               min(week_id) AS week_id
        FROM ({LINES}) l JOIN product_dim USING (product_id) WHERE section_name IS NOT NULL
        GROUP BY 1, 2, 3 HAVING count(DISTINCT l.product_id) = 1),
    steps AS (
        SELECT product_id AS from_product, lead(product_id) OVER (
                   PARTITION BY customer_id, section_name ORDER BY week_id, basket_id) AS to_product
        FROM visits QUALIFY to_product IS NOT NULL),
    rates AS (
        SELECT from_product, to_product, count(*) AS switches,
               count(*) / sum(count(*)) OVER (PARTITION BY from_product) AS switch_rate
        FROM steps GROUP BY 1, 2)
    SELECT rates.*, similarity_index, role_index
    FROM rates LEFT JOIN ({YEAR_SCORES}) ON product_a = from_product AND product_b = to_product
    WHERE from_product <> to_product"""

STORE_RANGE_GAPS = f"""
    WITH lines AS ({LINES}), substitutes AS ({YEAR_SUBSTITUTES}),
    sold AS (SELECT DISTINCT store_id, product_id FROM lines),
    gaps AS (
        SELECT store_id, unnest((SELECT list(DISTINCT product_id) FROM sold)) AS product_id
        FROM (SELECT DISTINCT store_id FROM sold)
        EXCEPT SELECT * FROM sold
        EXCEPT SELECT store_id, product_a FROM sold JOIN substitutes ON product_b = product_id),
    popularity AS (
        SELECT product_id, count(DISTINCT customer_id) AS customer_count FROM lines GROUP BY ALL)
    SELECT store_id, product_id,
           (row_number() OVER (
               PARTITION BY store_id ORDER BY customer_count DESC, product_id))::INT AS rank,
           customer_count,
           (SELECT count(*) FROM substitutes WHERE product_a = product_id) AS n_substitutes
    FROM gaps JOIN popularity USING (product_id) QUALIFY rank <= 20"""

CORE_RANGE_SELECTION = f"""
    WITH RECURSIVE ordered AS (
        SELECT model_id, product_id, coalesce(rivals, []) AS rivals, row_number() OVER (
                   PARTITION BY model_id ORDER BY customer_count DESC, product_id) AS place
        FROM model_products
        LEFT JOIN (SELECT model_id, product_a AS product_id, list(product_b) AS rivals
                   FROM ({STORED_SUBSTITUTES}) GROUP BY ALL) USING (model_id, product_id)
        WHERE customer_count > 0),
    walk(model_id, place, product_id, covered_by, core) AS (
        SELECT model_id, place, product_id, NULL::BIGINT, [product_id] FROM ordered WHERE place = 1
        UNION ALL
        SELECT o.model_id, o.place, o.product_id,
               [p FOR p IN core IF list_contains(rivals, p)][1],
               if(list_has_any(core, rivals), core, list_append(core, o.product_id))
        FROM walk w JOIN ordered o ON o.model_id = w.model_id AND o.place = w.place + 1)
    SELECT model_id, product_id, covered_by IS NULL AS kept, covered_by FROM walk"""

LAUNCH_BUYER_SOURCES = f"""
    WITH lines AS ({LINES}), rivals AS ({YEAR_SUBSTITUTES}),
    buyers AS (SELECT product_id, customer_id, min(week_id) AS first_week FROM lines GROUP BY ALL),
    habits AS (
        SELECT b.*, count(*) FILTER (l.week_id < first_week) > 0 AS earlier,
               count(*) FILTER (l.week_id > first_week) > 0 AS later
        FROM buyers b LEFT JOIN rivals ON product_a = b.product_id
        LEFT JOIN lines l ON l.product_id = product_b AND l.customer_id = b.customer_id
        GROUP BY ALL)
    SELECT product_id, min(first_week) AS launch_week,
           (SELECT count(*) FROM rivals WHERE product_a = product_id) AS n_substitutes,
           count(*) AS buyers, count(*) FILTER (NOT earlier) AS new_buyers,
           count(*) FILTER (earlier AND NOT later) AS switched_buyers,
           count(*) FILTER (earlier AND later) AS shared_buyers
    FROM habits, ({WINDOW}) GROUP BY product_id, start_week, end_week
    HAVING launch_week BETWEEN start_week + 8 AND end_week - 8"""
