SELECT
    'customers' AS dataset,
    unnest(['rows_before', 'rows_after', 'duplicates_removed', 'invalid_emails', 'regions_filled']) AS metric,
    unnest([
        (SELECT count(*) FROM customers_raw),
        count(*),
        (SELECT count(*) FROM customers_raw) - count(*),
        count(*) FILTER (NOT is_valid_email),
        count(*) FILTER (region_filled)
    ]) AS metric_value
FROM ${kept_customer_records}
UNION ALL
SELECT
    'orders',
    unnest(['rows_before', 'rows_after', 'rows_dropped', 'duplicates_removed', 'amounts_filled']),
    unnest([
        (SELECT count(*) FROM orders_raw),
        count(*),
        (SELECT count(*) FROM orders_raw) - count(*),
        0,
        count(*) FILTER (amount IS NULL)
    ])
FROM ${drop_unidentified_orders}
