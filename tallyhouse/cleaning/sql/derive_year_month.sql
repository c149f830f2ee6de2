SELECT *, left(order_date::VARCHAR, 7) AS order_year_month
FROM ${coerce_types}
