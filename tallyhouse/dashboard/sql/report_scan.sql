WITH sizes(report_name, report_rows) AS (
    VALUES
        ('monthly_revenue', (SELECT count(*) FROM ${monthly_revenue})),
        ('top_customers', (SELECT count(*) FROM ${top_customers})),
        ('category_performance', (SELECT count(*) FROM ${category_performance})),
        ('regional_analysis', (SELECT count(*) FROM ${regional_analysis}))
),
answers AS (
    SELECT request_id, count(*) AS answer_rows
    FROM (SELECT request_id FROM ${revenue_month_range} UNION ALL SELECT request_id FROM ${search_top_customers})
    GROUP BY request_id
)
SELECT
    request_id,
    report_name,
    CASE WHEN report_rows > 0 THEN 'ok' WHEN report_rows = 0 THEN 'empty_report' ELSE 'unknown_report' END AS outcome,
    CASE
        WHEN outcome <> 'ok' THEN NULL
        WHEN report_name IN ('monthly_revenue', 'top_customers') THEN coalesce(answer_rows, 0)
        ELSE report_rows
    END AS num_rows
FROM report_requests LEFT JOIN sizes USING (report_name) LEFT JOIN answers USING (request_id)
