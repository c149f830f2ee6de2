WITH periods AS (
    SELECT *, arg_max(region, version) OVER (PARTITION BY customer_id) AS last_region FROM ${customer_region_history}
)
SELECT
    region,
    order_year_month,
    count(*) AS num_orders,
    coalesce(sum(amount), 0) AS total_revenue,
    coalesce(sum(amount) FILTER (region <> last_region), 0) AS moved_revenue
FROM ${current_orders} JOIN periods USING (customer_id)
WHERE status = 'completed'
    AND order_date IS NOT NULL
    AND (valid_from IS NULL OR valid_from < order_date + 1)
    AND (valid_to IS NULL OR valid_to >= order_date + 1)
GROUP BY ALL
