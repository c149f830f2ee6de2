WITH before AS (
    SELECT 'customers' AS dataset, *
    FROM (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM ${sentinels_to_null}) UNPIVOT (nulls FOR column_name IN (*))
    UNION ALL
    SELECT 'orders', *
    FROM (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM ${orders_with_nulls}) UNPIVOT (nulls FOR column_name IN (*))
),
after AS (
    SELECT 'customers' AS dataset, *
    FROM (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM ${clean_customers}) UNPIVOT (nulls FOR column_name IN (*))
    UNION ALL
    SELECT 'orders', *
    FROM (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM ${clean_orders}) UNPIVOT (nulls FOR column_name IN (*))
)
SELECT dataset, column_name, before.nulls AS nulls_before, after.nulls AS nulls_after
FROM before JOIN after USING (dataset, column_name)
