SELECT 'orders' AS dataset, * FROM ${clean_orders}
UNION ALL BY NAME
SELECT 'customers' AS dataset, * FROM ${clean_customers}
