WITH orders AS (
    SELECT *, median(amount) FILTER (product IS NOT NULL) OVER (PARTITION BY product) AS product_median
    FROM ${typed_orders}
)
SELECT
    * EXCLUDE (product_median) REPLACE (coalesce(amount, product_median) AS amount),
    CASE
        WHEN amount IS NOT NULL THEN 'stated'
        WHEN product_median IS NOT NULL THEN 'product_median'
    END AS amount_source
FROM orders
