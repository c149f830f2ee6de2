SELECT
    customer_id,
    name,
    region,
    count(*) AS num_orders,
    coalesce(sum(amount), 0) AS total_spend,
    count(*) FILTER (order_date >= (SELECT cutoff_date FROM ${churn_cutoff})) = 0 AS churned
FROM ${enriched_sales}
WHERE customer_id IS NOT NULL AND name IS NOT NULL AND region IS NOT NULL
GROUP BY customer_id, name, region
