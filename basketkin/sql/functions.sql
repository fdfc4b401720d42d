-- Stage 3 as SQL functions, in a database that holds the tables totals, products and pairs.
-- Name that database first, for instance: SET database = affinity

-- Exact arithmetic. An index is truncated and a limit is sharp, so neither can be left to rounding.
-- Each row takes the cheapest way that is exact for it: doubles below 2^53, decimals of 38 digits,
-- or long arithmetic on five digits of base 10^18.

CREATE OR REPLACE FUNCTION ${database}.long_product(factors ARRAY<BIGINT>)
RETURNS ARRAY<BIGINT>
COMMENT 'The five digits of a product of up to four counts, the highest first'
RETURN reverse(aggregate(factors, array(1L, 0L, 0L, 0L, 0L), (digits, factor) -> aggregate(
    digits,
    named_struct('done', CAST(array() AS ARRAY<BIGINT>), 'carry', 0L),
    (so_far, digit) -> named_struct(
        'done', array_append(
            so_far.done, BIGINT((CAST(digit AS DECIMAL(18)) * factor + so_far.carry) % 1E18BD)),
        'carry', (CAST(digit AS DECIMAL(18)) * factor + so_far.carry) DIV 1E18BD)).done));

CREATE OR REPLACE FUNCTION ${database}.long_quotient(factors ARRAY<BIGINT>, divisors ARRAY<BIGINT>)
RETURNS BIGINT
COMMENT 'A product of up to four counts, divided by others and rounded down'
RETURN aggregate(
    divisors,
    ${database}.long_product(factors),
    (digits, divisor) -> aggregate(
        digits,
        named_struct('done', CAST(array() AS ARRAY<BIGINT>), 'carry', 0L),
        (so_far, digit) -> named_struct(
            'done', array_append(so_far.done, (so_far.carry * 1E18BD + digit) DIV divisor),
            'carry', BIGINT((so_far.carry * 1E18BD + digit) % divisor))).done,
    digits -> IF(
        digits <= array(0L, 0L, 0L, 9L, 223372036854775807L),
        BIGINT(digits[3] * 1E18BD + digits[4]),
        raise_error('INDEX_OVERFLOW: damaged counts give an index beyond 64 bits')));

CREATE OR REPLACE FUNCTION ${database}.ratio_at_most(
    a BIGINT, b BIGINT, c BIGINT, d BIGINT, e BIGINT, bound BIGINT)
RETURNS BOOLEAN
COMMENT 'Whether a * b * c / (d * e) is at most the bound'
RETURN CASE
    WHEN (DOUBLE(a) * b * c + DOUBLE(bound) * d * e < 9E15D) IS NOT FALSE OR bound < 0
        THEN DOUBLE(a) * b * c <= DOUBLE(bound) * d * e
    WHEN DOUBLE(a) * b * c + DOUBLE(bound) * d * e < 9E37D
        THEN CAST(a AS DECIMAL(38)) * b * c <= CAST(bound AS DECIMAL(38)) * d * e
    ELSE ${database}.long_product(array(a, b, c)) <= ${database}.long_product(array(bound, d, e))
END;

CREATE OR REPLACE FUNCTION ${database}.ratio_index(
    observed BIGINT, a BIGINT, b BIGINT, c BIGINT, d BIGINT, e BIGINT)
RETURNS BIGINT
COMMENT 'What was observed as a whole percentage of a * b * c / (d * e)'
RETURN CASE
    WHEN (100D * observed * d * e + DOUBLE(a) * b * c < 9E15D) IS NOT FALSE
        THEN (100 * observed * d * e) DIV (a * b * c)
    WHEN 100D * observed * d * e < least(9E37D, 9E18D * a * b * c) AND DOUBLE(a) * b * c < 9E37D
        THEN (CAST(observed AS DECIMAL(38)) * 100 * d * e) DIV (CAST(a AS DECIMAL(38)) * b * c)
    ELSE ${database}.long_quotient(array(100L, observed, d, e), array(a, b, c))
END;

-- The corrections and the expectations, for display.

CREATE OR REPLACE FUNCTION ${database}.store_factor(
    stores_both BIGINT, stores_a BIGINT, stores_b BIGINT)
RETURNS DOUBLE
COMMENT 'Of the stores of the less widely sold product, the share that also sold the other'
RETURN stores_both / least(stores_a, stores_b);

CREATE OR REPLACE FUNCTION ${database}.week_factor(
    weeks_both BIGINT, weeks_a BIGINT, weeks_b BIGINT, week_offset BIGINT DEFAULT 1)
RETURNS DOUBLE
COMMENT 'Of the weeks of the shorter-lived product, the share in which the other also sold'
RETURN weeks_both / (least(weeks_a, weeks_b) + week_offset);

CREATE OR REPLACE FUNCTION ${database}.expected_customers(
    customers_a BIGINT, customers_b BIGINT, total_customers BIGINT)
RETURNS DOUBLE
COMMENT 'Customers who would buy both products if they chose them independently'
RETURN DOUBLE(customers_a) * customers_b / total_customers;

CREATE OR REPLACE FUNCTION ${database}.expected_baskets(
    baskets_a BIGINT, baskets_b BIGINT, baskets_any BIGINT)
RETURNS DOUBLE
COMMENT 'Baskets of the common customers that would hold both products by chance'
RETURN DOUBLE(baskets_a) * baskets_b / baskets_any;

CREATE OR REPLACE FUNCTION ${database}.corrected_customers(
    customers_a BIGINT, customers_b BIGINT, total_customers BIGINT,
    stores_both BIGINT, stores_a BIGINT, stores_b BIGINT)
RETURNS DOUBLE
COMMENT 'Expected customers, allowing for stores that sold only one of the products'
RETURN ${database}.expected_customers(customers_a, customers_b, total_customers)
    * ${database}.store_factor(stores_both, stores_a, stores_b);

CREATE OR REPLACE FUNCTION ${database}.corrected_baskets(
    baskets_a BIGINT, baskets_b BIGINT, baskets_any BIGINT,
    weeks_both BIGINT, weeks_a BIGINT, weeks_b BIGINT, week_offset BIGINT DEFAULT 1)
RETURNS DOUBLE
COMMENT 'Expected baskets, allowing for weeks in which only one of the products sold'
RETURN ${database}.expected_baskets(baskets_a, baskets_b, baskets_any)
    * ${database}.week_factor(weeks_both, weeks_a, weeks_b, week_offset);

CREATE OR REPLACE FUNCTION ${database}.reported_weeks(
    weeks_both BIGINT, week_offset BIGINT DEFAULT 1)
RETURNS BIGINT
COMMENT 'The common weeks as the score table shows them'
RETURN weeks_both + week_offset;

-- The nine tests for thin data.

CREATE OR REPLACE FUNCTION ${database}.few_observed_customers(
    customers_both BIGINT, similarity_customers BIGINT DEFAULT 5)
RETURNS BOOLEAN
COMMENT 'Too few common customers for a similarity'
RETURN customers_both <= similarity_customers;

CREATE OR REPLACE FUNCTION ${database}.few_expected_customers(
    customers_a BIGINT, customers_b BIGINT, total_customers BIGINT,
    similarity_customers BIGINT DEFAULT 5)
RETURNS BOOLEAN
COMMENT 'Too few expected customers, before the store correction'
RETURN ${database}.ratio_at_most(
    customers_a, customers_b, 1, total_customers, 1, similarity_customers);

CREATE OR REPLACE FUNCTION ${database}.few_corrected_customers(
    customers_a BIGINT, customers_b BIGINT, total_customers BIGINT,
    stores_both BIGINT, stores_a BIGINT, stores_b BIGINT, similarity_customers BIGINT DEFAULT 5)
RETURNS BOOLEAN
COMMENT 'Too few expected customers, after the store correction'
RETURN ${database}.ratio_at_most(
    customers_a, customers_b, stores_both, total_customers, least(stores_a, stores_b),
    similarity_customers);

CREATE OR REPLACE FUNCTION ${database}.few_role_customers(
    customers_both BIGINT, role_customers BIGINT DEFAULT 5)
RETURNS BOOLEAN
COMMENT 'Too few common customers for a role'
RETURN customers_both <= role_customers;

CREATE OR REPLACE FUNCTION ${database}.few_observed_baskets(
    baskets_both BIGINT, role_baskets BIGINT DEFAULT 10)
RETURNS BOOLEAN
COMMENT 'Too few common baskets for a role'
RETURN baskets_both <= role_baskets;

CREATE OR REPLACE FUNCTION ${database}.few_expected_baskets(
    baskets_a BIGINT, baskets_b BIGINT, baskets_any BIGINT, role_baskets BIGINT DEFAULT 10)
RETURNS BOOLEAN
COMMENT 'Too few expected baskets, before the week correction'
RETURN ${database}.ratio_at_most(baskets_a, baskets_b, 1, baskets_any, 1, role_baskets);

CREATE OR REPLACE FUNCTION ${database}.few_corrected_baskets(
    baskets_a BIGINT, baskets_b BIGINT, baskets_any BIGINT,
    weeks_both BIGINT, weeks_a BIGINT, weeks_b BIGINT,
    role_baskets BIGINT DEFAULT 10, week_offset BIGINT DEFAULT 1)
RETURNS BOOLEAN
COMMENT 'Too few expected baskets, after the week correction'
RETURN ${database}.ratio_at_most(
    baskets_a, baskets_b, weeks_both, baskets_any, least(weeks_a, weeks_b) + week_offset,
    role_baskets);

CREATE OR REPLACE FUNCTION ${database}.zero_corrected_customers(
    customers_a BIGINT, customers_b BIGINT, stores_both BIGINT)
RETURNS BOOLEAN
COMMENT 'No common customer is expected, as when no store sold both products'
RETURN customers_a = 0 OR customers_b = 0 OR stores_both = 0;

CREATE OR REPLACE FUNCTION ${database}.zero_corrected_baskets(
    baskets_a BIGINT, baskets_b BIGINT, weeks_both BIGINT)
RETURNS BOOLEAN
COMMENT 'No common basket is expected, as when the products never sold in the same week'
RETURN baskets_a = 0 OR baskets_b = 0 OR weeks_both = 0;

-- The two indexes.

CREATE OR REPLACE FUNCTION ${database}.similarity_index(
    customers_both BIGINT, customers_a BIGINT, customers_b BIGINT, total_customers BIGINT,
    stores_both BIGINT, stores_a BIGINT, stores_b BIGINT, similarity_customers BIGINT DEFAULT 5)
RETURNS BIGINT
COMMENT 'Common customers as a percentage of those expected. -1: too thin, -2: no common store'
RETURN CASE
    WHEN ${database}.few_observed_customers(customers_both, similarity_customers)
        AND ${database}.few_corrected_customers(customers_a, customers_b, total_customers,
            stores_both, stores_a, stores_b, similarity_customers) THEN -1
    WHEN ${database}.zero_corrected_customers(customers_a, customers_b, stores_both) THEN -2
    ELSE ${database}.ratio_index(customers_both,
        customers_a, customers_b, stores_both, total_customers, least(stores_a, stores_b))
END;

CREATE OR REPLACE FUNCTION ${database}.role_index(
    baskets_both BIGINT, baskets_a BIGINT, baskets_b BIGINT, baskets_any BIGINT,
    weeks_both BIGINT, weeks_a BIGINT, weeks_b BIGINT,
    customers_both BIGINT, customers_a BIGINT, customers_b BIGINT, stores_both BIGINT,
    role_customers BIGINT DEFAULT 5, role_baskets BIGINT DEFAULT 10, week_offset BIGINT DEFAULT 1)
RETURNS BIGINT
COMMENT 'Common baskets as a percentage of those expected, or a reason code from -1 to -4'
RETURN CASE
    WHEN ${database}.few_observed_baskets(baskets_both, role_baskets)
        AND ${database}.few_corrected_baskets(baskets_a, baskets_b, baskets_any,
            weeks_both, weeks_a, weeks_b, role_baskets, week_offset) THEN -1
    WHEN ${database}.zero_corrected_customers(customers_a, customers_b, stores_both) THEN -2
    WHEN ${database}.zero_corrected_baskets(baskets_a, baskets_b, weeks_both) THEN -3
    WHEN ${database}.few_role_customers(customers_both, role_customers) THEN -4
    ELSE ${database}.ratio_index(baskets_both,
        baskets_a, baskets_b, weeks_both, baskets_any, least(weeks_a, weeks_b) + week_offset)
END;

-- What the functions are applied to.

CREATE OR REPLACE VIEW ${database}.usable_pairs
COMMENT 'Each pair whose stored counts are sound, with all the counts that its scores need'
WITH SCHEMA EVOLUTION AS
SELECT p.model_id, product_a, product_b, customers_both, baskets_any, baskets_a, baskets_b,
    baskets_both, stores_both, weeks_both, total_customers,
    a.customer_count AS customers_a, a.store_count AS stores_a, a.week_count AS weeks_a,
    b.customer_count AS customers_b, b.store_count AS stores_b, b.week_count AS weeks_b
FROM ${database}.pairs p
JOIN ${database}.products a ON a.model_id = p.model_id AND a.product_id = product_a
JOIN ${database}.products b ON b.model_id = p.model_id AND b.product_id = product_b
JOIN ${database}.totals t ON t.model_id = p.model_id
WHERE product_a < product_b
    AND baskets_any > 0
    AND least(customers_both, baskets_a, baskets_b, baskets_both, stores_both, weeks_both) >= 0
    AND a.store_count > 0 AND least(a.customer_count, a.basket_count, a.week_count) >= 0
    AND b.store_count > 0 AND least(b.customer_count, b.basket_count, b.week_count) >= 0
    AND total_customers > 0 AND least(total_baskets, total_weeks, total_stores) >= 0;
