SELECT
    if(product_id IN ${missing_markers}, NULL, product_id) AS product_id,
    if(product_name IN ${missing_markers}, NULL, product_name) AS product_name,
    if(category IN ${missing_markers}, NULL, category) AS category,
    unit_price
FROM products
