SELECT order_year_month, count(*) AS num_orders, coalesce(sum(amount), 0) AS total_revenue
FROM ${current_orders}
WHERE status = 'completed' AND order_year_month IS NOT NULL
GROUP BY ALL
