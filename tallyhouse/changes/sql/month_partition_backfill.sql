WITH stored AS ${clean_orders},
latest AS ${latest_order_updates},
tagged AS (
    SELECT 'before' AS tag, * FROM stored
    UNION ALL SELECT 'after', * FROM ${current_orders}
    UNION ALL SELECT 'touched', * FROM stored SEMI JOIN latest USING (order_id)
    UNION ALL SELECT 'touched', * FROM latest
)
SELECT
    order_year_month,
    count(*) FILTER (tag = 'before') AS orders_before,
    count(*) FILTER (tag = 'after') AS orders_after,
    coalesce(sum(amount) FILTER (tag = 'after' AND status = 'completed'), 0) AS completed_revenue,
    bool_or(tag = 'touched') AS rewritten
FROM tagged
GROUP BY order_year_month
