WITH updates AS (WITH orders_raw AS (SELECT DISTINCT * FROM order_updates) FROM ${typed_orders})
SELECT u.* REPLACE (
    coalesce(
        if(u.product IS NULL, NULL, amount),
        median_amount,
        (SELECT median(amount) FROM ${impute_group_median} WHERE product IS NOT NULL)
    ) AS amount
)
FROM updates u LEFT JOIN ${product_amount_medians} m ON u.product = m.product
