WITH RECURSIVE records AS (SELECT * FROM ${clean_customer_records} WHERE customer_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.customer_id AS one_id, b.customer_id AS other_id
    FROM records a JOIN records b USING (email)
    WHERE a.is_valid_email
),
reach(customer_id, reached_id) AS (
    SELECT customer_id, customer_id FROM records
    UNION
    SELECT customer_id, other_id FROM reach JOIN links ON reached_id = one_id
)
SELECT customer_id, min(reached_id) AS group_id, count(*) AS group_size
FROM reach
GROUP BY customer_id
