-- The layout and day of each readable date_text in the caller's table date_texts.
WITH layouts(layout, shape) AS (
    VALUES ('ymd', '\d{4}-\d{1,2}-\d{1,2}'), ('dmy', '\d{1,2}/\d{1,2}/\d{4}'), ('mdy', '\d{1,2}-\d{1,2}-\d{4}')
)
SELECT DISTINCT
    date_text,
    layout,
    CASE layout
        WHEN 'ymd' THEN try_strptime(date_text, '%Y-%m-%d')
        WHEN 'dmy' THEN try_strptime(date_text, '%d/%m/%Y')
        ELSE try_strptime(date_text, '%m-%d-%Y')
    END::DATE AS parsed_date
FROM date_texts JOIN layouts ON regexp_full_match(date_text, shape)
WHERE parsed_date IS NOT NULL AND NOT contains(date_text, '0000')
