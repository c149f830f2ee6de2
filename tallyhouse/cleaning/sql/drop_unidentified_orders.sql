SELECT *
FROM ${orders_with_nulls}
WHERE order_id IS NOT NULL OR customer_id IS NOT NULL
