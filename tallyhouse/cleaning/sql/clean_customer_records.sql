WITH date_texts AS (SELECT DISTINCT signup_date AS date_text FROM customers_raw),
records AS (
    SELECT c.* REPLACE (
        nullif(name, '') AS name,
        nullif(nullif(regexp_replace(lower(email), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''), 'nan') AS email,
        parsed_date AS signup_date
    )
    FROM ${fill_missing_region} c LEFT JOIN ${readable_dates} ON signup_date = date_text
)
SELECT *, coalesce(email LIKE '%@%' AND email LIKE '%.%', false) AS is_valid_email
FROM records
