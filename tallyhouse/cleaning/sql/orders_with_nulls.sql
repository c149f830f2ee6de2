SELECT * REPLACE (
    if(order_id IN ${missing_markers}, NULL, order_id) AS order_id,
    if(customer_id IN ${missing_markers}, NULL, customer_id) AS customer_id,
    if(product IN ${missing_markers}, NULL, product) AS product,
    if(amount IN ${missing_markers}, NULL, amount) AS amount,
    if(order_date IN ${missing_markers}, NULL, order_date) AS order_date,
    if(status IN ${missing_markers}, NULL, status) AS status
)
FROM orders_raw
