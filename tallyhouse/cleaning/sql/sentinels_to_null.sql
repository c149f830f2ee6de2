SELECT * REPLACE (
    if(customer_id IN ${missing_markers}, NULL, customer_id) AS customer_id,
    if(name IN ${missing_markers}, NULL, name) AS name,
    if(email IN ${missing_markers}, NULL, email) AS email,
    if(region IN ${missing_markers}, NULL, region) AS region,
    if(signup_date IN ${missing_markers}, NULL, signup_date) AS signup_date
)
FROM customers_raw
