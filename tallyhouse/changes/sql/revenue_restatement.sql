WITH days AS (SELECT DISTINCT received_at::DATE AS as_of_date FROM order_updates),
latest AS (
    SELECT as_of_date, order_id, status, amount, order_year_month
    FROM days JOIN ${clean_order_updates} ON received_at::DATE <= as_of_date
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of_date, order_id ORDER BY changed_at DESC, update_id DESC) = 1
),
exported AS (SELECT as_of_date, order_id, status, amount, order_year_month FROM days, ${clean_orders})
SELECT as_of_date, order_year_month, count(*) AS num_orders, coalesce(sum(amount), 0) AS total_revenue
FROM (FROM exported ANTI JOIN latest USING (as_of_date, order_id) UNION ALL FROM latest)
WHERE status = 'completed' AND order_year_month IS NOT NULL
GROUP BY ALL
