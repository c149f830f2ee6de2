-- Every raw order with the defects that it has, if any.
WITH date_texts AS (SELECT DISTINCT order_date AS date_text FROM orders_raw)
SELECT
    o.*,
    concat_ws(
        ',',
        if(order_id NOT IN ${missing_markers}, NULL, 'no_order_id'),
        if(customer_id NOT IN ${missing_markers}, NULL, 'no_customer_id'),
        if(product NOT IN ${missing_markers}, NULL, 'no_product'),
        if(stated_amount IS NULL, 'no_amount', NULL),
        if(parsed_date IS NULL, 'no_date', NULL),
        if(meaning IS NULL, 'no_status', NULL)
    ) AS reasons
FROM orders_raw o
LEFT JOIN ${stated_amounts} ON amount = amount_text
LEFT JOIN ${readable_dates} ON order_date = date_text
LEFT JOIN ${known_statuses} ON status = status_text
