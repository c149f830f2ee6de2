SELECT
    'monthly_revenue' AS report,
    order_year_month AS row_key,
    'total_revenue' AS metric,
    total_revenue AS metric_value
FROM ${monthly_revenue}
UNION ALL
SELECT 'top_customers', customer_id, unnest(['total_spend', 'churned']), unnest([total_spend, churned::DOUBLE])
FROM ${top_customers}
UNION ALL
SELECT
    'category_performance',
    category,
    unnest(['total_revenue', 'avg_order_value', 'num_orders']),
    unnest([total_revenue, avg_order_value, num_orders])
FROM ${category_performance}
UNION ALL
SELECT
    'regional_analysis',
    region,
    unnest(['num_customers', 'num_orders', 'total_revenue', 'avg_revenue_per_customer']),
    unnest([num_customers, num_orders, total_revenue, avg_revenue_per_customer])
FROM ${regional_analysis}
