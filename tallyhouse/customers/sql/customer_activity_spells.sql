WITH bought AS ${purchases},
days AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS pause
    FROM (SELECT DISTINCT customer_id, order_date FROM bought)
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 90) OVER (PARTITION BY customer_id ORDER BY order_date) AS spell FROM days
)
SELECT
    customer_id,
    spell::INTEGER AS spell_no,
    min(order_date) AS first_date,
    max(order_date) AS last_date,
    count(*) AS num_orders,
    coalesce(sum(amount), 0) AS total_spend,
    (first_date - lag(last_date) OVER (PARTITION BY customer_id ORDER BY spell))::INTEGER AS gap_days
FROM bought JOIN numbered USING (customer_id, order_date)
GROUP BY customer_id, spell
