WITH customers_raw AS (FROM customer_updates)
SELECT c.*, count(DISTINCT update_id) AS num_updates, max(changed_at) AS last_changed_at
FROM ${clean_customers} c JOIN ${sentinels_to_null} u ON c.customer_id IS NOT DISTINCT FROM u.customer_id
GROUP BY ALL
