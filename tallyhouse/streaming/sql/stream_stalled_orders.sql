WITH updates AS (WITH orders_raw AS (FROM order_updates) FROM ${typed_orders} WHERE order_id IS NOT NULL),
waits AS (SELECT order_id, min(changed_at) AS pending_since FROM updates WHERE status = 'pending' GROUP BY order_id)
SELECT w.order_id, pending_since, min(changed_at) AS settled_at
FROM waits w LEFT JOIN updates u ON u.order_id = w.order_id AND status <> 'pending' AND changed_at >= pending_since
GROUP BY w.order_id, pending_since
HAVING coalesce(settled_at, (SELECT max(changed_at) FROM order_updates)) > pending_since + INTERVAL 168 HOURS
