WITH buyers AS (
    SELECT customer_id, max(order_date) AS last_completed_date, (SELECT cutoff_date FROM ${churn_cutoff}) AS cutoff_date
    FROM ${typed_orders}
    WHERE status = 'completed' AND customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT *, coalesce(last_completed_date < cutoff_date, true) AS churned
FROM buyers
