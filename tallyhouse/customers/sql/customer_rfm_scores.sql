WITH buyers AS (
    SELECT
        customer_id,
        ((SELECT latest_order_date FROM ${churn_cutoff}) - max(order_date))::INTEGER AS recency_days,
        count(*) AS num_orders,
        coalesce(sum(amount), 0) AS total_spend
    FROM ${purchases}
    GROUP BY customer_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY num_orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY round(total_spend, 4)) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
