SELECT 'customers_clean' AS table_name, count(*) AS num_rows, 6 AS num_columns, NULL::DOUBLE AS total_value
FROM ${clean_customers}
UNION ALL SELECT 'orders_clean', count(*), 7, coalesce(sum(amount), 0) FROM ${clean_orders}
UNION ALL SELECT 'monthly_revenue', count(*), 2, coalesce(sum(total_revenue), 0) FROM ${monthly_revenue}
UNION ALL SELECT 'top_customers', count(*), 5, coalesce(sum(total_spend), 0) FROM ${top_customers}
UNION ALL SELECT 'category_performance', count(*), 4, coalesce(sum(total_revenue), 0) FROM ${category_performance}
UNION ALL SELECT 'regional_analysis', count(*), 5, coalesce(sum(total_revenue), 0) FROM ${regional_analysis}
