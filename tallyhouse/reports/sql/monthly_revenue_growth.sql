WITH report AS (SELECT (order_year_month || '-01')::DATE AS month, total_revenue FROM ${monthly_revenue}),
calendar AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM report),
filled AS (SELECT month, coalesce(total_revenue, 0) AS total_revenue FROM calendar LEFT JOIN report USING (month))
SELECT
    left(month::VARCHAR, 7) AS order_year_month,
    total_revenue,
    sum(total_revenue) OVER months AS running_revenue,
    total_revenue / nullif(lag(total_revenue, 1) OVER months, 0) AS month_ratio,
    total_revenue / nullif(lag(total_revenue, 12) OVER months, 0) AS year_ratio
FROM filled
WINDOW months AS (ORDER BY month)
