SELECT category, coalesce(sum(amount), 0) AS total_revenue, avg(amount) AS avg_order_value, count(amount) AS num_orders
FROM ${join_products}
WHERE status = 'completed' AND category IS NOT NULL
GROUP BY ALL
