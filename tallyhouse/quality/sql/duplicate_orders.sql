WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, status ORDER BY amount DESC) AS size_rank
    FROM ${clean_orders}
    WHERE order_id IS NOT NULL
)
SELECT
    order_id,
    count(*) AS num_rows,
    count(DISTINCT (customer_id, product, amount, order_date, status)) AS num_versions,
    count(*) FILTER (status = 'completed') AS num_completed,
    coalesce(sum(amount) FILTER (status = 'completed' AND size_rank > 1), 0) AS excess_revenue
FROM ranked
GROUP BY order_id
HAVING count(*) > 1
