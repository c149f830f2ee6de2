WITH regions AS ${regional_analysis}
SELECT
    coalesce(sum(total_revenue), 0) AS total_revenue,
    (SELECT coalesce(sum(num_customers), 0)::BIGINT FROM regions) AS total_customers,
    (SELECT coalesce(sum(num_orders), 0)::BIGINT FROM regions) AS total_orders,
    (SELECT count(*) FROM ${category_performance}) AS total_categories,
    min(order_year_month) AS first_month,
    max(order_year_month) AS last_month
FROM ${monthly_revenue}
