SELECT customer_id, churned, count(*) AS num_orders, coalesce(sum(amount), 0) AS total_spend
FROM ${completed_orders} JOIN ${customer_churn_flags} USING (customer_id)
GROUP BY ALL
