WITH orders AS ${clean_orders},
orphans AS (
    SELECT 'customer' AS kind, customer_id AS key_value, * FROM orders ANTI JOIN ${clean_customers} USING (customer_id)
    UNION ALL
    SELECT 'product', product, * FROM orders ANTI JOIN ${listings} ON product = product_name
)
SELECT
    kind,
    key_value,
    count(*) AS num_orders,
    coalesce(sum(amount) FILTER (status = 'completed'), 0) AS completed_revenue,
    min(order_date) AS first_date,
    max(order_date) AS last_date
FROM orphans
WHERE key_value IS NOT NULL
GROUP BY ALL
