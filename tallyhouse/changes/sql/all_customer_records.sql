SELECT * FROM customers_raw
UNION ALL
SELECT customer_id, name, email, region, signup_date FROM customer_updates
