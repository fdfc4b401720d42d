"""DuckDB reference queries for the `networks` jobs that can be expressed in SQL."""

from basketkin.plans.inputs_sql import (
    IS_COMPLEMENT,
    STORED_PAIRS,
    STORED_SCORES,
    STORED_SUBSTITUTES,
)

AFFINITY_GRAPH_EXPORT = f"""
    SELECT model_id, product_a AS product_id, product_desc AS label, category_name AS group_name,
           count(*) AS degree, sum(similarity_index)::BIGINT AS strength
    FROM ({STORED_SCORES}) LEFT JOIN product_dim d ON d.product_id = product_a
    WHERE similarity_index > 100 GROUP BY 1, 2, 3, 4"""

SUBSTITUTE_GROUPS = f"""
    WITH RECURSIVE links AS ({STORED_SUBSTITUTES}),
    reached(model_id, product_id, other) AS (
        SELECT model_id, product_a, product_b FROM links
        UNION
        SELECT r.model_id, product_id, product_b
        FROM reached r JOIN links l ON l.model_id = r.model_id AND product_a = other)
    SELECT model_id, product_id, min(other) AS group_id, count(*) AS group_size
    FROM reached GROUP BY ALL"""

COMPLEMENT_BUNDLES = f"""
    WITH links AS (SELECT * FROM ({STORED_PAIRS}) WHERE {IS_COMPLEMENT}),
    bundles AS (
        SELECT ab.model_id, ab.product_a, ab.product_b, bc.product_b AS product_c,
               least(ab.role_index, bc.role_index, ac.role_index) AS min_role,
               least(ab.similarity_index, bc.similarity_index, ac.similarity_index)
                   AS min_similarity
        FROM links ab
        JOIN links bc ON bc.model_id = ab.model_id AND bc.product_a = ab.product_b
        JOIN links ac ON ac.model_id = ab.model_id AND ac.product_a = ab.product_a
            AND ac.product_b = bc.product_b)
    SELECT model_id, product_a, product_b, product_c,
           (row_number() OVER (PARTITION BY model_id ORDER BY
               min_role DESC, min_similarity DESC, product_a, product_b, product_c))::INT AS rank,
           min_role, min_similarity
    FROM bundles QUALIFY rank <= 20"""

PRODUCT_CENTRALITY = f"""
    WITH RECURSIVE links AS (
        SELECT *, role_index / sum(role_index) OVER (PARTITION BY model_id, product_a) AS share,
               count(DISTINCT product_a) OVER (PARTITION BY model_id) AS n
        FROM ({STORED_SCORES}) WHERE {IS_COMPLEMENT}),
    walk(step, model_id, product_id, n_complements, centrality) AS (
        SELECT 0, model_id, product_a, count(*), 1 / max(n) FROM links GROUP BY 2, 3
        UNION ALL
        SELECT step + 1, w.model_id, product_b, count(*),
               0.15::DOUBLE / max(n) + 0.85 * sum(centrality * share)
        FROM walk w JOIN links l ON l.model_id = w.model_id AND product_a = product_id
        WHERE step < 20 GROUP BY 1, 2, 3)
    SELECT * EXCLUDE (step) FROM walk WHERE step = 20"""
