WITH orders AS ${orders_with_nulls}
SELECT kind, key_value, count(*) AS approx_orders
FROM (SELECT unnest(['customer', 'product']) AS kind, unnest([customer_id, product]) AS key_value FROM orders)
WHERE key_value IS NOT NULL
GROUP BY kind, key_value
HAVING count(*) * 100 >= (SELECT count(*) FROM orders)
