SELECT
    grouping(order_year_month, region, category)::INTEGER AS rolled_up,
    order_year_month,
    region,
    category,
    count(*) AS num_orders,
    count(DISTINCT customer_id) AS num_customers,
    coalesce(sum(amount), 0) AS total_revenue
FROM ${enriched_sales}
GROUP BY CUBE (order_year_month, region, category)
HAVING count(*) > 0
