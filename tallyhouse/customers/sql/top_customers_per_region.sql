SELECT
    region,
    row_number() OVER (PARTITION BY region ORDER BY round(total_spend, 4) DESC, customer_id)::INTEGER AS position,
    customer_id,
    name,
    total_spend,
    churned
FROM ${named_buyers}
QUALIFY position <= 10
