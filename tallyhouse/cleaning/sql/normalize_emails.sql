SELECT * REPLACE (
    nullif(nullif(regexp_replace(lower(email), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''), 'nan') AS email
)
FROM ${sentinels_to_null}
