SELECT o.status AS status_text, meaning AS status, count(*) AS num_rows
FROM ${orders_with_nulls} o LEFT JOIN ${known_statuses} k ON o.status = k.status_text
WHERE o.status IS NOT NULL
GROUP BY ALL
