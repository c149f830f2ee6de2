WITH records AS ${all_customer_records},
merged AS (WITH customers_raw AS (FROM records) FROM ${clean_customers})
SELECT
    n.*,
    CASE
        WHEN o.region IS NULL THEN 'inserted'
        WHEN (n.name, n.email, n.region, n.signup_date) IS DISTINCT FROM (o.name, o.email, o.region, o.signup_date)
            THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM merged n LEFT JOIN ${clean_customers} o ON n.customer_id IS NOT DISTINCT FROM o.customer_id
