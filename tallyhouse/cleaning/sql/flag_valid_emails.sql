SELECT *, coalesce(email LIKE '%@%' AND email LIKE '%.%', false) AS is_valid_email
FROM ${normalize_emails}
