SELECT * REPLACE (
    regexp_replace(name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS name,
    regexp_replace(region, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS region
)
FROM ${sentinels_to_null}
