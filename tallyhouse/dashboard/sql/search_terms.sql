SELECT request_id, lower(regexp_replace(coalesce(search_term, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS term
FROM report_requests
WHERE report_name = 'top_customers'
