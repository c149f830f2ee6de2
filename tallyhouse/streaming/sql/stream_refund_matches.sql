WITH updates AS ${clean_order_updates}
SELECT
    r.update_id AS refund_update_id,
    c.update_id AS completed_update_id,
    order_id,
    c.amount AS completed_amount,
    (epoch_us(r.changed_at) - epoch_us(c.changed_at)) // 1000000 AS seconds_to_refund
FROM updates r JOIN updates c USING (order_id)
WHERE r.status = 'refunded'
    AND c.status = 'completed'
    AND c.changed_at BETWEEN r.changed_at - INTERVAL 720 HOURS AND r.changed_at
