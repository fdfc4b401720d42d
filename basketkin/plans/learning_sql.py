"""DuckDB reference queries for the `learning` jobs that can be expressed in SQL."""

from basketkin.plans.inputs_sql import STORED_SCORES

PRODUCT_DISTANCES = f"""
    WITH scores AS ({STORED_SCORES})
    SELECT model_id, product_a, product_b,
           CASE WHEN product_a = product_b THEN 0
                WHEN similarity_index >= 0 THEN 100 / (100 + similarity_index)
                ELSE 1 END AS distance
    FROM (SELECT DISTINCT model_id, product_a FROM scores)
    JOIN (SELECT DISTINCT model_id, product_b FROM scores) USING (model_id)
    LEFT JOIN scores USING (model_id, product_a, product_b)"""
