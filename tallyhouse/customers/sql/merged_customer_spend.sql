SELECT
    group_id,
    group_size,
    coalesce(sum(num_orders), 0)::BIGINT AS num_orders,
    coalesce(sum(total_spend), 0) AS total_spend,
    count(*) FILTER (churned) AS num_churned_ids,
    bool_and(churned) AS churned
FROM ${customer_identity_groups} LEFT JOIN ${buyer_summary} USING (customer_id)
WHERE group_size > 1
GROUP BY group_id, group_size
