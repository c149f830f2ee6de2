SELECT
    product,
    count(*) AS num_orders,
    count(stated_amount) AS num_stated,
    count(amount) - count(stated_amount) AS num_unreadable,
    median(stated_amount) AS median_amount
FROM ${drop_unidentified_orders} LEFT JOIN ${stated_amounts} ON amount = amount_text
WHERE product IS NOT NULL
GROUP BY product
