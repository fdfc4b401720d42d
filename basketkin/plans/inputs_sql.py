"""Reference implementation of the model in DuckDB SQL, shared by the per-job queries.

It deliberately uses self-joins and 128-bit integers, which keeps it short enough to review
manually and independent of the techniques used in the Spark code. Each query is a complete SELECT.
"""

from __future__ import annotations

MEASURES = "similarity_index, role_index, stores_both, weeks_both_reported"
IS_COMPLEMENT = "similarity_index > 100 AND role_index > 100"
IS_SUBSTITUTE = "similarity_index > 100 AND role_index BETWEEN 0 AND 99"
RELATION = """
    CASE WHEN similarity_index < 0 THEN 'unscored'
         WHEN similarity_index <= 100 THEN 'unrelated'
         WHEN role_index < 0 THEN 'similar'
         WHEN role_index > 100 THEN 'complement'
         WHEN role_index < 100 THEN 'substitute'
         ELSE 'neutral' END"""


def lines_sql(
    sales_query: str,
    week_filter: str = "week_id BETWEEN earliest + 1 AND earliest + 52",
) -> str:
    """Build the stage 1 query, which prepares the purchase lines.

    `week_filter` may reference `earliest` and `latest`, the first and last weeks in `sales_query`.
    """
    return f"""
    SELECT store_id, product_id, customer_id, basket_id, week_id
    FROM (SELECT product_id, basket_id, week_id,
                 max(store_id) OVER (PARTITION BY basket_id) AS store_id,
                 max(customer_id) OVER (PARTITION BY basket_id) AS customer_id,
                 min(week_id) OVER () AS earliest, max(week_id) OVER () AS latest
          FROM ({sales_query}))
    WHERE store_id IS NOT NULL AND customer_id IS NOT NULL AND {week_filter}"""


def counts_sql(lines_query: str, final_select: str, model_id_expr: str = "1") -> str:
    """Build the stage 2 query, which aggregates counts for each value of `model_id_expr`.

    `final_select` reads from the `totals`, `products` and `pairs` CTEs.
    """

    def cooccurrence_sql(join_keys: str, count_alias: str) -> str:
        distinct_subquery = (
            f"(SELECT DISTINCT model_id, {join_keys}, product_id FROM counted)"
        )
        return f"""
        SELECT model_id, a.product_id AS product_a, b.product_id AS product_b, count(*) AS {count_alias}
        FROM {distinct_subquery} a JOIN {distinct_subquery} b USING (model_id, {join_keys})
        WHERE a.product_id < b.product_id GROUP BY ALL"""

    return f"""
    WITH counted AS MATERIALIZED (SELECT {model_id_expr} AS model_id, * FROM ({lines_query})),
    totals AS (
        SELECT model_id, count(DISTINCT customer_id) AS total_customers,
               count(DISTINCT (customer_id, basket_id)) AS total_baskets,
               count(DISTINCT week_id) AS total_weeks, count(DISTINCT store_id) AS total_stores
        FROM counted GROUP BY ALL),
    products AS (
        SELECT model_id, product_id, count(DISTINCT customer_id) AS customer_count,
               count(DISTINCT (customer_id, basket_id)) AS basket_count,
               count(DISTINCT week_id) AS week_count, count(DISTINCT store_id) AS store_count
        FROM counted GROUP BY ALL),
    bought AS (
        SELECT model_id, customer_id, product_id, count(DISTINCT basket_id) AS baskets
        FROM counted GROUP BY ALL),
    shoppers AS (
        SELECT model_id, customer_id, count(DISTINCT basket_id) AS baskets
        FROM counted GROUP BY ALL),
    common AS (
        SELECT model_id, a.product_id AS product_a, b.product_id AS product_b,
               count(*) AS customers_both, sum(s.baskets)::BIGINT AS baskets_any,
               sum(a.baskets)::BIGINT AS baskets_a, sum(b.baskets)::BIGINT AS baskets_b
        FROM bought a JOIN bought b USING (model_id, customer_id)
        JOIN shoppers s USING (model_id, customer_id)
        WHERE a.product_id < b.product_id GROUP BY ALL),
    pairs AS (
        SELECT common.*, coalesce(n_baskets, 0) AS baskets_both,
               coalesce(n_stores, 0) AS stores_both, coalesce(n_weeks, 0) AS weeks_both
        FROM common
        NATURAL LEFT JOIN ({cooccurrence_sql("customer_id, basket_id", "n_baskets")})
        NATURAL LEFT JOIN ({cooccurrence_sql("store_id", "n_stores")})
        NATURAL LEFT JOIN ({cooccurrence_sql("week_id", "n_weeks")}))
    {final_select}"""


def enriched_pairs_sql(prefix: str) -> str:
    """Build a query for the valid pairs, joined to their product counts and model totals.

    Reads the tables `<prefix>totals`, `<prefix>products` and `<prefix>pairs`.
    """
    count_columns = ", ".join(
        f"{side}.{unit}_count AS {unit}_count_{side}"
        for side in "ab"
        for unit in ("customer", "basket", "week", "store")
    )
    return f"""
    SELECT p.model_id, product_a, product_b, customers_both, baskets_any, baskets_a, baskets_b,
           baskets_both, stores_both, weeks_both, total_customers, {count_columns}
    FROM {prefix}pairs p
    JOIN {prefix}totals t ON t.model_id = p.model_id
    JOIN {prefix}products a ON a.model_id = p.model_id AND a.product_id = product_a
    JOIN {prefix}products b ON b.model_id = p.model_id AND b.product_id = product_b
    WHERE product_a < product_b
      AND least(total_customers, baskets_any, a.store_count, b.store_count) > 0
      AND least(total_baskets, total_weeks, total_stores, customers_both, baskets_a, baskets_b,
                baskets_both, stores_both, weeks_both, a.customer_count, a.basket_count,
                a.week_count, b.customer_count, b.basket_count, b.week_count) >= 0"""


def scored_pairs_sql(prefix: str, limits: tuple[int, int, int] = (5, 5, 10)) -> str:
    """Build the stage 3 query, which scores each unordered pair.

    Expected customers are `ec_top / ec_bottom`; expected baskets are `eb_top / eb_bottom`.
    """
    customer_limit, role_customer_limit, basket_limit = limits
    return f"""
    SELECT *, weeks_both + 1 AS weeks_both_reported,
        (CASE WHEN customers_both <= {customer_limit} AND ec_top <= {customer_limit} * ec_bottom THEN -1
              WHEN ec_top = 0 THEN -2
              ELSE ec_bottom * customers_both * 100 // ec_top END)::BIGINT AS similarity_index,
        (CASE WHEN baskets_both <= {basket_limit} AND eb_top <= {basket_limit} * eb_bottom THEN -1
              WHEN ec_top = 0 THEN -2
              WHEN eb_top = 0 THEN -3
              WHEN customers_both <= {role_customer_limit} THEN -4
              ELSE eb_bottom * baskets_both * 100 // eb_top END)::BIGINT AS role_index
    FROM (SELECT *, customer_count_a::HUGEINT * customer_count_b * stores_both AS ec_top,
                 total_customers::HUGEINT * least(store_count_a, store_count_b) AS ec_bottom,
                 baskets_a::HUGEINT * baskets_b * weeks_both AS eb_top,
                 baskets_any::HUGEINT * (least(week_count_a, week_count_b) + 1) AS eb_bottom
          FROM ({enriched_pairs_sql(prefix)}))"""


def pairs_from_lines_sql(lines_query: str, model_id_expr: str = "1") -> str:
    """Build a query that counts and scores each unordered pair (stages 2 and 3)."""
    return counts_sql(lines_query, scored_pairs_sql(""), model_id_expr)


def mirrored_pairs_sql(pairs_query: str) -> str:
    return f"""
    SELECT model_id, unnest([p.product_a, p.product_b]) AS product_a,
           unnest([p.product_b, p.product_a]) AS product_b, {MEASURES}
    FROM ({pairs_query}) p"""


def complement_lists_sql(scores_query: str) -> str:
    return f"""
    SELECT model_id, product_a, product_b,
           (row_number() OVER (PARTITION BY model_id, product_a
                ORDER BY role_index DESC, similarity_index DESC, product_b))::INT AS rank,
           similarity_index, role_index
    FROM ({scores_query}) WHERE {IS_COMPLEMENT} QUALIFY rank <= 10"""


DATED_SALES = """
    SELECT ss_store_sk AS store_id, ss_item_sk AS product_id, ss_customer_sk AS customer_id,
           ss_ticket_number AS basket_id, d_week_seq AS week_id, ss_sales_price AS price,
           ss_loaded_at::DATE AS load_date, ss_loaded_at::DATE - d_date AS delay_days
    FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk"""
WINDOW = f"SELECT min(week_id) + 1 AS start_week, min(week_id) + 52 AS end_week FROM ({DATED_SALES})"
LINES = lines_sql(DATED_SALES)
YEAR_PAIRS = pairs_from_lines_sql(LINES)
YEAR_SCORES = mirrored_pairs_sql(YEAR_PAIRS)
YEAR_SUBSTITUTES = f"SELECT * FROM ({YEAR_SCORES}) WHERE {IS_SUBSTITUTE}"
YEAR_COMPLEMENT_LISTS = complement_lists_sql(YEAR_SCORES)

STORED_PAIRS = scored_pairs_sql("model_")
STORED_SCORES = mirrored_pairs_sql(STORED_PAIRS)
STORED_SUBSTITUTES = f"SELECT * FROM ({STORED_SCORES}) WHERE {IS_SUBSTITUTE}"
DELISTED = "SELECT product_id FROM product_dim WHERE delist_planned"

EXTRACT_LINES = r"""
    SELECT file_name, line_no, good, if(good, n[1], NULL) AS store_id,
           if(good, n[2], NULL) AS product_id, if(good, n[3], NULL) AS customer_id,
           if(good, n[4], NULL) AS basket_id, if(good, n[5], NULL) AS week_id
    FROM (SELECT file_name, line_no,
                 [if(regexp_full_match(f, ' *[+-]?[0-9]+ *'), TRY_CAST(f AS BIGINT), NULL)
                  FOR f IN string_split(regexp_replace(line_text, '\r$', ''), chr(9))[1:5]] AS n,
                 coalesce(list_count(n) = 5, false) AS good
          FROM (SELECT DISTINCT * FROM purchase_files))"""
ACCEPTED_LINES = f"""
    SELECT * EXCLUDE (good) FROM ({EXTRACT_LINES})
    WHERE line_no <> 1 QUALIFY bool_and(good) OVER (PARTITION BY file_name)"""
