WITH members AS (SELECT *, count(*) OVER (PARTITION BY signup_month) AS cohort_size FROM ${signed_up_customers})
SELECT
    signup_month,
    date_diff('month', signup_date, order_date)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS num_buyers,
    num_buyers / cohort_size AS retention,
    coalesce(sum(amount), 0) AS total_revenue
FROM members JOIN ${purchases} USING (customer_id)
WHERE months_since >= 0
GROUP BY signup_month, months_since, cohort_size
