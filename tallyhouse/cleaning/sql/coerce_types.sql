WITH date_texts AS (SELECT DISTINCT order_date AS date_text FROM orders_raw)
SELECT o.* REPLACE (stated_amount AS amount, parsed_date AS order_date)
FROM ${drop_unidentified_orders} o
LEFT JOIN ${stated_amounts} ON o.amount = amount_text
LEFT JOIN ${readable_dates} ON o.order_date = date_text
