"""DuckDB SQL equivalents of the jobs in `reports`."""

from basketkin.plans.inputs_sql import (
    RELATION,
    STORED_PAIRS,
    STORED_SCORES,
    YEAR_PAIRS,
    YEAR_SCORES,
    scored_pairs_sql,
)

PAIR_EXPECTATIONS_AND_FLAGS = f"""
    SELECT model_id, product_a, product_b,
           stores_both / least(store_count_a, store_count_b) AS store_factor,
           weeks_both / (least(week_count_a, week_count_b) + 1) AS week_factor,
           customer_count_a::HUGEINT * customer_count_b / total_customers AS expected_customers,
           baskets_a::HUGEINT * baskets_b / baskets_any AS expected_baskets,
           ec_top / ec_bottom AS corrected_customers, eb_top / eb_bottom AS corrected_baskets,
           customers_both <= 5 AS few_observed_customers,
           customer_count_a::HUGEINT * customer_count_b <= 5 * total_customers
               AS few_expected_customers,
           ec_top <= 5 * ec_bottom AS few_corrected_customers,
           customers_both <= 5 AS few_role_customers, baskets_both <= 10 AS few_observed_baskets,
           baskets_a::HUGEINT * baskets_b <= 10 * baskets_any AS few_expected_baskets,
           eb_top <= 10 * eb_bottom AS few_corrected_baskets,
           ec_top = 0 AS zero_corrected_customers, eb_top = 0 AS zero_corrected_baskets
    FROM ({STORED_PAIRS})"""

WIDELY_SOLD_PAIRS = f"""
    SELECT *, row_number() OVER (
               PARTITION BY model_id ORDER BY similarity_index DESC, product_a, product_b) AS rank
    FROM ({STORED_SCORES}) WHERE stores_both > 500 AND weeks_both_reported > 50"""

TOP_SIMILAR_PAIRS = f"""
    SELECT product_a, product_b,
           (row_number() OVER (ORDER BY similarity_index DESC, product_a, product_b))::INT AS rank,
           similarity_index, role_index, customers_both
    FROM ({YEAR_PAIRS}) WHERE similarity_index >= 0 QUALIFY rank <= 100"""

SCORES_WITH_DESCRIPTIONS = f"""
    SELECT model_id, product_a, product_b, similarity_index, role_index,
           a.product_desc AS desc_a, a.brand_name AS brand_a, a.category_name AS category_a,
           b.product_desc AS desc_b, b.brand_name AS brand_b, b.category_name AS category_b
    FROM ({STORED_SCORES})
    LEFT JOIN product_dim a ON a.product_id = product_a
    LEFT JOIN product_dim b ON b.product_id = product_b"""

CLASSIFY_PAIRS = f"""
    SELECT model_id, product_a, product_b, similarity_index, role_index, {RELATION} AS relation
    FROM ({STORED_SCORES})"""

CATEGORY_COHESION = f"""
    SELECT category_name, count(DISTINCT product_a) AS n_products,
           avg(similarity_index) FILTER (inside) AS mean_inside,
           avg(similarity_index) FILTER (NOT inside) AS mean_outside,
           count(*) FILTER (place = 1 AND NOT inside) AS n_nearest_outside
    FROM (SELECT a.category_name, product_a, similarity_index,
                 a.category_name = b.category_name AS inside,
                 row_number() OVER (
                     PARTITION BY product_a ORDER BY similarity_index DESC, product_b) AS place
          FROM ({YEAR_SCORES})
          JOIN product_dim a ON a.product_id = product_a AND a.category_name IS NOT NULL
          JOIN product_dim b ON b.product_id = product_b AND b.category_name IS NOT NULL
          WHERE similarity_index >= 0)
    GROUP BY category_name"""

RESCORE_WITH_OTHER_LIMITS = f"""
    SELECT limit_set, model_id, product_a, product_b, u.similarity_index, u.role_index,
           n.similarity_index AS new_similarity_index, n.role_index AS new_role_index
    FROM (SELECT 'loose' AS limit_set, * FROM ({scored_pairs_sql("model_", (0, 1, 2))})
          UNION ALL SELECT 'strict', * FROM ({scored_pairs_sql("model_", (20, 30, 50))})) n
    JOIN ({STORED_PAIRS}) u USING (model_id, product_a, product_b)
    WHERE u.similarity_index <> n.similarity_index OR u.role_index <> n.role_index"""

CORRECTION_EFFECT = f"""
    SELECT model_id, product_a, product_b, similarity_index, role_index,
           (100::HUGEINT * customers_both * total_customers
               // (customer_count_a::HUGEINT * customer_count_b))::BIGINT AS similarity_uncorrected,
           (100::HUGEINT * baskets_both * baskets_any
               // (baskets_a::HUGEINT * baskets_b))::BIGINT AS role_uncorrected,
           (100::HUGEINT * baskets_both * baskets_any
               * nullif(least(week_count_a, week_count_b), 0) // eb_top)::BIGINT AS role_no_offset
    FROM ({STORED_PAIRS}) WHERE similarity_index >= 0 AND role_index >= 0"""

SCORE_DRIFT_BETWEEN_MODELS = f"""
    WITH labelled AS (SELECT *, {RELATION} AS label FROM ({STORED_PAIRS})),
    lineage AS (
        SELECT n.model_id, max(o.model_id) AS previous_model_id
        FROM model_totals n JOIN model_totals o USING (model_desc)
        WHERE o.model_id < n.model_id GROUP BY ALL),
    compared AS (
        SELECT DISTINCT l.model_id, product_a, product_b, previous_model_id
        FROM lineage l JOIN labelled s ON s.model_id IN (l.model_id, l.previous_model_id))
    SELECT c.*, coalesce(n.label, 'absent') AS relation,
           coalesce(o.label, 'absent') AS previous_relation,
           if(n.similarity_index >= 0 AND o.similarity_index >= 0,
              n.similarity_index - o.similarity_index, NULL) AS similarity_change,
           if(n.role_index >= 0 AND o.role_index >= 0,
              n.role_index - o.role_index, NULL) AS role_change
    FROM compared c
    LEFT JOIN labelled n
        ON n.model_id = c.model_id AND n.product_a = c.product_a AND n.product_b = c.product_b
    LEFT JOIN labelled o ON o.model_id = c.previous_model_id
        AND o.product_a = c.product_a AND o.product_b = c.product_b
    WHERE n.label IS DISTINCT FROM o.label"""

CALIBRATE_SUBSTITUTE_CUTOFFS = f"""
    WITH listed AS (
        SELECT similarity_index, role_index, a.section_name = b.section_name AS same
        FROM ({YEAR_PAIRS}) JOIN product_dim a ON a.product_id = product_a
        JOIN product_dim b ON b.product_id = product_b
        WHERE least(similarity_index, role_index) >= 0 AND same IS NOT NULL),
    trials AS (
        SELECT s::INT AS similarity_cut, r::INT AS role_cut,
               (SELECT count(*) FROM listed WHERE same) AS n_same_section,
               count(same) AS n_flagged, count(*) FILTER (same) AS n_agreed
        FROM generate_series(50, 300, 25) s(s) CROSS JOIN generate_series(25, 150, 25) r(r)
        LEFT JOIN listed ON similarity_index > s AND role_index < r GROUP BY s, r)
    SELECT *, n_agreed / greatest(n_flagged, 1) AS precision_rate,
           n_agreed / greatest(n_same_section, 1) AS recall_rate,
           2 * n_agreed / greatest(n_flagged + n_same_section, 1) AS f1_score,
           row_number() OVER (ORDER BY f1_score DESC, similarity_cut DESC, role_cut) = 1 AS is_best
    FROM trials"""
