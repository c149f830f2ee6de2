SELECT request_id, c.*
FROM ${search_terms} JOIN ${top_customers} c ON contains(lower(name), term)
