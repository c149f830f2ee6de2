-- The status that each recognised status text in the orders means.
WITH vocabulary(meaning, spellings) AS (
    VALUES
        ('completed', ['completed', 'complete', 'done']),
        ('pending', ['pending', 'in progress', 'waiting']),
        ('cancelled', ['cancelled', 'canceled', 'cancel']),
        ('refunded', ['refunded', 'refund', 'money back'])
)
SELECT status AS status_text, meaning
FROM (SELECT DISTINCT status FROM orders_raw)
JOIN vocabulary
    ON list_contains(spellings, lower(regexp_replace(status, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')))
