SELECT
    category,
    order_year_month,
    count(*) AS num_orders,
    count(*) FILTER (status = 'completed') AS num_completed,
    count(*) FILTER (status = 'pending') AS num_pending,
    count(*) FILTER (status = 'cancelled') AS num_cancelled,
    count(*) FILTER (status = 'refunded') AS num_refunded,
    count(*) FILTER (status IS NULL) AS num_unknown,
    coalesce(sum(amount) FILTER (status = 'refunded'), 0) AS refunded_amount,
    num_refunded / nullif(num_refunded + num_completed, 0) AS refund_rate
FROM ${join_products}
GROUP BY category, order_year_month
