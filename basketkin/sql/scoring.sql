-- Stage 3: replaces the table explained_scores with every usable pair in both directions, its
-- scores and the working behind them. Run functions.sql and limits.sql first, and say where the
-- table's files go, for instance: SET folder = /lake/affinity

USE ${database};

DROP TABLE IF EXISTS ${database}.explained_scores;

INSERT OVERWRITE DIRECTORY '${folder}/explained_scores' USING parquet
SELECT model_id, ends.product_a, ends.product_b, scored.* EXCEPT (model_id, low, high)
FROM (
    SELECT model_id, product_a AS low, product_b AS high,
        similarity_index(customers_both, customers_a, customers_b, total_customers,
            stores_both, stores_a, stores_b, similarity_customers) AS similarity_index,
        role_index(baskets_both, baskets_a, baskets_b, baskets_any,
            weeks_both, weeks_a, weeks_b, customers_both, customers_a, customers_b, stores_both,
            role_customers, role_baskets, week_offset) AS role_index,
        stores_both,
        reported_weeks(weeks_both, week_offset) AS weeks_both_reported,
        store_factor(stores_both, stores_a, stores_b) AS store_factor,
        week_factor(weeks_both, weeks_a, weeks_b, week_offset) AS week_factor,
        expected_customers(customers_a, customers_b, total_customers) AS expected_customers,
        expected_baskets(baskets_a, baskets_b, baskets_any) AS expected_baskets,
        corrected_customers(customers_a, customers_b, total_customers,
            stores_both, stores_a, stores_b) AS corrected_customers,
        corrected_baskets(baskets_a, baskets_b, baskets_any,
            weeks_both, weeks_a, weeks_b, week_offset) AS corrected_baskets,
        few_observed_customers(customers_both, similarity_customers)
            AS few_observed_customers,
        few_expected_customers(customers_a, customers_b, total_customers,
            similarity_customers) AS few_expected_customers,
        few_corrected_customers(customers_a, customers_b, total_customers,
            stores_both, stores_a, stores_b, similarity_customers) AS few_corrected_customers,
        few_role_customers(customers_both, role_customers) AS few_role_customers,
        few_observed_baskets(baskets_both, role_baskets) AS few_observed_baskets,
        few_expected_baskets(baskets_a, baskets_b, baskets_any, role_baskets)
            AS few_expected_baskets,
        few_corrected_baskets(baskets_a, baskets_b, baskets_any,
            weeks_both, weeks_a, weeks_b, role_baskets, week_offset) AS few_corrected_baskets,
        zero_corrected_customers(customers_a, customers_b, stores_both) AS zero_corrected_customers,
        zero_corrected_baskets(baskets_a, baskets_b, weeks_both) AS zero_corrected_baskets
    FROM usable_pairs
    WHERE least(weeks_a, weeks_b) > -week_offset
) scored
LATERAL VIEW stack(2, low, high, high, low) ends AS product_a, product_b;

CREATE TABLE ${database}.explained_scores USING parquet LOCATION '${folder}/explained_scores';
