SELECT * FROM ${join_customers} LEFT JOIN ${listings} ON product IS NOT DISTINCT FROM product_name
