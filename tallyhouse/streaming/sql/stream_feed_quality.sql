WITH orders_raw AS (FROM order_updates)
SELECT
    date_trunc('hour', received_at) AS hour_start,
    count(*) AS num_deliveries,
    count(DISTINCT update_id) AS num_updates,
    count(DISTINCT update_id) FILTER (contains(reasons, 'no_order_id,no_customer_id')) AS num_dropped,
    count(DISTINCT update_id) FILTER (contains(reasons, 'no_amount')) AS num_no_amount,
    count(DISTINCT update_id) FILTER (contains(reasons, 'no_date')) AS num_no_date,
    count(DISTINCT update_id) FILTER (contains(reasons, 'no_status')) AS num_no_status,
    floor(max(epoch_us(received_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM ${order_defects}
GROUP BY ALL
