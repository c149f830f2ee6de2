SELECT
    * EXCLUDE (churned),
    row_number() OVER by_spend AS position,
    sum(total_spend) OVER by_spend / nullif(sum(total_spend) OVER (), 0) AS cumulative_share
FROM ${named_buyers}
WINDOW by_spend AS (ORDER BY round(total_spend, 4) DESC, customer_id)
