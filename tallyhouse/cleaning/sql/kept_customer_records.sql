SELECT *
FROM ${clean_customer_records}
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY signup_date DESC NULLS LAST, name NULLS LAST, email NULLS LAST, region, region_filled
) = 1
