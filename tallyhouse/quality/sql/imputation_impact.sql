SELECT
    order_year_month,
    amount_source,
    count(*) AS num_orders,
    coalesce(sum(amount), 0) AS total_revenue,
    total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY order_year_month), 0) AS revenue_share
FROM ${impute_global_median}
WHERE status = 'completed'
GROUP BY order_year_month, amount_source
