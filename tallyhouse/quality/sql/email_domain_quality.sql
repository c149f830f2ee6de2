WITH customers AS (SELECT *, count(email) OVER (PARTITION BY email) AS holders FROM ${clean_customers})
SELECT
    nullif(regexp_extract(email, '@([^@]*)$', 1), '') AS domain,
    count(*) AS num_customers,
    count(*) FILTER (is_valid_email) AS num_valid,
    count(DISTINCT email) AS num_addresses,
    count(*) FILTER (holders > 1) AS num_shared
FROM customers
GROUP BY ALL
