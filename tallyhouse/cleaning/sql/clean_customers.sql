SELECT customer_id, name, email, region, signup_date, is_valid_email
FROM ${kept_customer_records}
