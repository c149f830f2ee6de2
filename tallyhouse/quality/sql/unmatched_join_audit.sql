WITH with_customers AS ${join_customers}
SELECT
    (SELECT count(*) FROM ${clean_orders}) AS num_orders,
    (SELECT count(*) FROM with_customers) AS rows_after_customers,
    count(*) AS rows_after_products,
    (SELECT count(*) FROM with_customers WHERE name IS NULL) AS no_customer,
    count(*) FILTER (product_name IS NULL) AS no_product
FROM ${enriched_orders}
