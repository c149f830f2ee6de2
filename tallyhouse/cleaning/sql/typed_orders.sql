SELECT o.* REPLACE (meaning AS status)
FROM ${derive_year_month} o LEFT JOIN ${known_statuses} ON o.status = status_text
