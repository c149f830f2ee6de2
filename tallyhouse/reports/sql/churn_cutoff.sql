SELECT max(order_date) AS latest_order_date, max(order_date) - 90 AS cutoff_date
FROM ${typed_orders}
