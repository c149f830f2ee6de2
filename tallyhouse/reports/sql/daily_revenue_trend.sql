SELECT DISTINCT ON (region, order_date)
    region,
    order_date,
    count(*) OVER the_day AS num_orders,
    coalesce(sum(amount) OVER the_day, 0) AS total_revenue,
    coalesce(sum(amount) OVER thirty_days, 0) AS revenue_30d,
    count(DISTINCT customer_id) OVER thirty_days AS buyers_30d
FROM ${enriched_sales}
WHERE region IS NOT NULL AND order_date IS NOT NULL
WINDOW
    the_day AS (PARTITION BY region, order_date),
    thirty_days AS (PARTITION BY region ORDER BY order_date RANGE INTERVAL 29 DAYS PRECEDING)
