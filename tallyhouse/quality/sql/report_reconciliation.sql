WITH sales AS (
    SELECT o.*, name, region, category, row_number() OVER (PARTITION BY order_no) AS copy_no
    FROM (SELECT *, row_number() OVER () AS order_no FROM ${completed_orders}) o
    LEFT JOIN ${clean_customers} c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
    LEFT JOIN ${listings} ON product IS NOT DISTINCT FROM product_name
),
reports AS (
    SELECT unnest(['monthly_revenue', 'category_performance', 'regional_analysis', 'customer_spend', 'clean_orders'])
        AS report
),
judged AS (
    SELECT
        report,
        copy_no,
        amount,
        CASE report
            WHEN 'monthly_revenue' THEN order_year_month IS NOT NULL
            WHEN 'category_performance' THEN category IS NOT NULL
            WHEN 'regional_analysis' THEN region IS NOT NULL
            WHEN 'customer_spend' THEN customer_id IS NOT NULL AND name IS NOT NULL AND region IS NOT NULL
            ELSE copy_no = 1
        END AS included
    FROM reports LEFT JOIN sales ON true
)
SELECT
    report,
    count(copy_no) FILTER (included) AS rows_included,
    coalesce(sum(amount) FILTER (included), 0) AS revenue_included,
    count(copy_no) FILTER (NOT included) AS rows_left_out,
    coalesce(sum(amount) FILTER (NOT included), 0) AS revenue_left_out
FROM judged
GROUP BY report
