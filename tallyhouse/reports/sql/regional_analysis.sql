SELECT
    region,
    count(DISTINCT customer_id) AS num_customers,
    count(order_id) AS num_orders,
    coalesce(sum(amount), 0) AS total_revenue,
    total_revenue / nullif(num_customers, 0) AS avg_revenue_per_customer
FROM ${enriched_sales}
WHERE region IS NOT NULL
GROUP BY region
