WITH pairs AS (
    SELECT
        changed_at::DATE - unnest(range(7))::INTEGER AS window_start,
        category,
        amount,
        received_at > changed_at + INTERVAL 48 HOURS AS is_late
    FROM ${clean_order_updates} JOIN ${listings} ON product IS NOT DISTINCT FROM product_name
    WHERE status = 'completed' AND category IS NOT NULL
)
SELECT
    window_start,
    category,
    count(*) FILTER (NOT is_late) AS num_updates,
    coalesce(sum(amount) FILTER (NOT is_late), 0) AS total_amount,
    count(*) FILTER (is_late) AS num_late
FROM pairs
GROUP BY ALL
