WITH bought AS ${purchases},
span AS (
    SELECT min(order_date) AS first_day, (SELECT latest_order_date FROM ${churn_cutoff}) AS latest_day FROM bought
),
months AS (
    SELECT unnest(generate_series(date_trunc('month', first_day), latest_day, INTERVAL 1 MONTH)) AS month, latest_day
    FROM span
),
states AS (
    SELECT as_of_date, customer_id, max(order_date) >= as_of_date - 90 AS active
    FROM (SELECT least(last_day(month), latest_day) AS as_of_date FROM months) JOIN bought ON order_date <= as_of_date
    GROUP BY as_of_date, customer_id
)
SELECT
    as_of_date,
    count(*) AS num_buyers,
    count(*) FILTER (active) AS num_active,
    count(*) FILTER (NOT active) AS num_churned,
    count(*) FILTER (was_active AND NOT active) AS num_lost,
    count(*) FILTER (NOT was_active AND active) AS num_won_back
FROM (SELECT *, lag(active) OVER (PARTITION BY customer_id ORDER BY as_of_date) AS was_active FROM states)
GROUP BY as_of_date
