WITH waits AS (
    SELECT
        customer_id,
        region,
        signup_month,
        min(order_date - signup_date) FILTER (order_date >= signup_date) AS days_waited,
        bool_or(order_date < signup_date) AS bought_before
    FROM ${signed_up_customers} LEFT JOIN ${purchases} USING (customer_id)
    GROUP BY ALL
)
SELECT
    region,
    signup_month,
    count(*) AS num_customers,
    count(days_waited) AS num_converted,
    median(days_waited::DOUBLE) AS median_days,
    count(*) FILTER (bought_before) AS num_bought_before
FROM waits
GROUP BY ALL
