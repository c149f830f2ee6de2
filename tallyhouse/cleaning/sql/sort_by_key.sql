SELECT *, row_number() OVER (ORDER BY customer_id NULLS LAST) AS position
FROM ${clean_customers}
