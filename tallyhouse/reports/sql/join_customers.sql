SELECT o.*, c.* EXCLUDE (customer_id)
FROM ${clean_orders} o LEFT JOIN ${clean_customers} c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
