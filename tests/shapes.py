"""Expected columns for each query without a plain SQL equivalent, formatted as "key columns | other columns"."""

EXPECTED_SCHEMAS = {
    "consolidated_orders": (
        "| source order_id customer_id product amount order_date status order_year_month update_id file_id"
    ),
    "order_repair_job": (
        "| order_id customer_id product amount order_date status order_year_month num_copies customer_repaired "
        "product_repaired"
    ),
    "json_records_sink": "| dataset row_key record",
    "json_records_export": "| dataset row_key record",
    "customer_sample_extract": "| order_id customer_id product amount order_date status order_year_month",
    "csv_file_audit": "file_id | file_name outcome num_rows num_columns",
    "csv_scan_checked": "file_id record_no | order_id customer_id product amount order_date status",
    "incremental_file_load": "file_id | action first_file_id rows_loaded rows_dropped",
    "fuzzy_customer_matching": "customer_id | group_id group_size evidence",
    "product_name_suggestions": "product | num_orders suggested_name distance",
    "approx_amount_quantiles": "product percent | num_stated approx_amount",
    "approx_column_profile": "dataset column_name | num_present max_length approx_distinct",
    "approx_regional_buyers": "region period | num_orders approx_buyers",
    "churn_prediction": "customer_id | idle_days churned churn_probability",
    "customer_value_forecast": "customer_id | past_spend actual_spend predicted_spend",
    "customer_segments": "customer_id | recency_days num_orders total_spend segment",
    "revenue_forecast": "category order_year_month | actual_revenue forecast_revenue",
    "amount_imputation_model": "| order_id customer_id product order_date stated_amount predicted_amount",
    "refund_risk": "| order_id customer_id product amount order_date refunded refund_probability",
    "product_recommendations": "customer_id position | product bought_later",
    "product_category_prediction": "product | num_orders predicted_category",
    "revenue_anomaly_explanation": (
        "order_date dimension position | total_revenue expected_revenue anomaly_score member member_revenue "
        "member_expected share_of_departure"
    ),
}
