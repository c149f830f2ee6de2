WITH date_texts AS (SELECT DISTINCT signup_date AS date_text FROM customers_raw)
SELECT customer_id, name, email, region, parsed_date AS signup_date
FROM ${sentinels_to_null} c LEFT JOIN ${readable_dates} ON c.signup_date = date_text
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY parsed_date DESC NULLS LAST, name NULLS LAST, email NULLS LAST, region NULLS LAST
) = 1
