WITH updates AS (WITH customers_raw AS (FROM customer_updates) FROM ${clean_customer_records}),
states AS (
    SELECT customer_id, region, NULL::TIMESTAMP AS valid_from FROM ${clean_customers}
    UNION ALL
    SELECT customer_id, arg_max(region, update_id), changed_at FROM updates GROUP BY ALL
),
moves AS (
    SELECT *
    FROM states
    WHERE customer_id IS NOT NULL
    QUALIFY region IS DISTINCT FROM lag(region) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    customer_id,
    (row_number() OVER history)::INTEGER AS version,
    region,
    valid_from,
    lead(valid_from) OVER history AS valid_to
FROM moves
WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
