-- The limits that scoring.sql uses: counts at or below them are too thin to score. To score again
-- under others, change them and rerun that script, for instance: SET VARIABLE role_baskets = 20

DECLARE OR REPLACE VARIABLE similarity_customers BIGINT DEFAULT 5;
DECLARE OR REPLACE VARIABLE role_customers BIGINT DEFAULT 5;
DECLARE OR REPLACE VARIABLE role_baskets BIGINT DEFAULT 10;

-- Added to the denominator of the week correction, and to the reported weeks.
DECLARE OR REPLACE VARIABLE week_offset BIGINT DEFAULT 1;
