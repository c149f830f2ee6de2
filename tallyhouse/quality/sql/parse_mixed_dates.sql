WITH date_texts AS (
    SELECT 'orders' AS dataset, order_date AS date_text, count(*) AS num_rows FROM ${orders_with_nulls} GROUP BY ALL
    UNION ALL
    SELECT 'customers', signup_date, count(*) FROM ${sentinels_to_null} GROUP BY ALL
)
SELECT dataset, date_text, layout, parsed_date, num_rows
FROM date_texts LEFT JOIN ${readable_dates} USING (date_text)
WHERE date_text IS NOT NULL
