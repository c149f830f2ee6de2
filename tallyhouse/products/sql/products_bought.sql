SELECT DISTINCT customer_id, product
FROM ${typed_orders} JOIN ${listings} ON product = product_name
WHERE status = 'completed' AND customer_id IS NOT NULL
