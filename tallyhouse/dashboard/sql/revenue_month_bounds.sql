SELECT min(order_year_month) AS first_month, max(order_year_month) AS last_month
FROM ${monthly_revenue}
