WITH records AS ${all_customer_records},
merged_orders AS MATERIALIZED ${upsert_orders},
refreshed AS (WITH customers_raw AS (FROM records), orders_raw AS (FROM merged_orders) FROM ${report_figures})
SELECT report, row_key, metric, o.metric_value AS old_value, n.metric_value AS new_value
FROM ${report_figures} o FULL JOIN refreshed n USING (report, row_key, metric)
