WITH records AS (SELECT *, max(signup_date) OVER (PARTITION BY customer_id) AS latest FROM ${clean_customer_records})
SELECT
    customer_id,
    count(*) AS num_records,
    count(DISTINCT (name, email, region, signup_date)) AS num_versions,
    count(DISTINCT email) AS num_emails,
    count(DISTINCT region) AS num_regions,
    min(signup_date) AS first_signup,
    max(signup_date) AS kept_signup,
    count(DISTINCT (name, email, region)) FILTER (signup_date IS NOT DISTINCT FROM latest) > 1 AS tied
FROM records
GROUP BY customer_id
HAVING count(*) > 1
