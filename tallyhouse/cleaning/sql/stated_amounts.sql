-- The number that each readable amount text in the orders states.
SELECT DISTINCT amount AS amount_text, try_cast(regexp_replace(amount, '[\s\v]', '', 'g') AS DOUBLE) AS stated_amount
FROM orders_raw
WHERE regexp_full_match(amount, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*') AND isfinite(stated_amount)
