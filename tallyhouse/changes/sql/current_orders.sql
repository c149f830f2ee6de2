WITH latest AS ${latest_order_updates}
SELECT * FROM ${clean_orders} ANTI JOIN latest USING (order_id)
UNION ALL
SELECT * FROM latest
