WITH stated AS (
    SELECT
        order_id,
        customer_id,
        product,
        amount,
        quantile_cont(amount, 0.25) OVER (PARTITION BY product) AS q1,
        quantile_cont(amount, 0.75) OVER (PARTITION BY product) AS q3
    FROM ${typed_orders}
    WHERE product IS NOT NULL AND amount IS NOT NULL
)
SELECT
    *,
    CASE
        WHEN q1 - 3 * (q3 - q1) - amount > 0.000001 THEN 'low'
        WHEN amount - (q3 + 3 * (q3 - q1)) > 0.000001 THEN 'high'
    END AS side
FROM stated
WHERE side IS NOT NULL
