SELECT *, reasons LIKE 'no_order_id,no_customer_id%' AS dropped
FROM ${order_defects}
WHERE reasons <> ''
