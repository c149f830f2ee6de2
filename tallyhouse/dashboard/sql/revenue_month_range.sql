SELECT request_id, order_year_month, total_revenue
FROM report_requests
JOIN ${monthly_revenue}
    ON (coalesce(start_month, '') = '' OR order_year_month >= start_month)
    AND (coalesce(end_month, '') = '' OR order_year_month <= end_month)
WHERE report_name = 'monthly_revenue'
