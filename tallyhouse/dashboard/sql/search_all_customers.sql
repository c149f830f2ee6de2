WITH terms AS (SELECT term, count(*) AS num_requests FROM ${search_terms} WHERE term <> '' GROUP BY term),
buyers AS MATERIALIZED (SELECT *, lower(name) AS lower_name FROM ${customer_spend})
SELECT
    term,
    num_requests,
    count(customer_id) AS num_matches,
    coalesce(sum(total_spend), 0) AS matched_spend,
    arg_min(customer_id, position) AS best_customer_id
FROM terms LEFT JOIN buyers ON contains(lower_name, term)
GROUP BY ALL
