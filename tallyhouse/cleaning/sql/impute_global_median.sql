WITH orders AS MATERIALIZED ${impute_group_median},
overall AS (SELECT median(amount) FROM orders WHERE product IS NOT NULL)
SELECT * REPLACE (
    if(product IS NULL OR amount IS NULL, (FROM overall), amount) AS amount,
    if(product IS NULL OR amount IS NULL, 'overall_median', amount_source) AS amount_source
)
FROM orders
