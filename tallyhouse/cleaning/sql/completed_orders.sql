SELECT * FROM ${clean_orders} WHERE status = 'completed'
