SELECT
    region,
    count(*) AS num_registered,
    count(churned) AS num_buyers,
    count(*) FILTER (churned) AS num_churned,
    num_churned / nullif(num_buyers, 0) AS churn_rate,
    coalesce(sum(total_spend) FILTER (churned), 0) AS churned_spend
FROM ${clean_customers} LEFT JOIN ${buyer_summary} USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY region
