WITH names AS (
    SELECT
        product_name AS product,
        count(*) AS num_listings,
        count(DISTINCT category) AS num_categories,
        min(unit_price) FILTER (isfinite(unit_price) AND unit_price > 0) AS unit_price
    FROM ${listings}
    WHERE product_name IS NOT NULL
    GROUP BY product_name
)
SELECT
    product AS product_name,
    num_listings,
    num_categories,
    unit_price,
    count(status) AS num_completed,
    coalesce(sum(amount), 0) AS total_revenue,
    max(order_date) AS last_sold,
    median_amount / unit_price AS price_ratio
FROM names LEFT JOIN ${completed_orders} USING (product) LEFT JOIN ${product_amount_medians} USING (product)
GROUP BY ALL
