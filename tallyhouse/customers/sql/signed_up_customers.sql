SELECT *, left(signup_date::VARCHAR, 7) AS signup_month
FROM ${clean_customers}
WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL
