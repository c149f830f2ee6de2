WITH answers AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY order_year_month) AS position
    FROM ${revenue_month_range}
    UNION ALL BY NAME
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(total_spend, 4) DESC, customer_id) AS position
    FROM ${search_top_customers}
    UNION ALL BY NAME
    SELECT request_id, r.*, row_number() OVER (PARTITION BY request_id ORDER BY category) AS position
    FROM report_requests, ${category_performance} r
    WHERE report_name = 'category_performance'
    UNION ALL BY NAME
    SELECT request_id, r.*, row_number() OVER (PARTITION BY request_id ORDER BY region) AS position
    FROM report_requests, ${regional_analysis} r
    WHERE report_name = 'regional_analysis'
)
SELECT
    request_id, CAST(coalesce(position, 0) AS INTEGER) AS position, outcome, order_year_month, customer_id, name, region,
    category, total_revenue, total_spend, churned, avg_order_value, num_orders, num_customers, avg_revenue_per_customer
FROM ${report_scan} LEFT JOIN answers USING (request_id)
