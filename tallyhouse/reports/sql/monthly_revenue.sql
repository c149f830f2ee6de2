SELECT order_year_month, coalesce(sum(amount), 0) AS total_revenue
FROM ${enriched_sales}
WHERE order_year_month IS NOT NULL
GROUP BY ALL
