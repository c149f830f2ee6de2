WITH sales AS (
    SELECT category, product_name, count(*) AS num_orders, coalesce(sum(amount), 0) AS total_revenue
    FROM ${join_products}
    WHERE status = 'completed' AND category IS NOT NULL AND product_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    category,
    row_number() OVER (
        PARTITION BY category ORDER BY round(s.total_revenue, 4) DESC, product_name
    )::INTEGER AS position,
    product_name,
    s.num_orders,
    s.total_revenue,
    s.total_revenue / nullif(c.total_revenue, 0) AS revenue_share
FROM sales s JOIN ${category_performance} c USING (category)
QUALIFY position <= 10
