SELECT * FROM ${enriched_orders} WHERE status = 'completed'
