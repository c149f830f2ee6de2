WITH keyed AS (SELECT *, unnest(['name', 'region', 'total_spend', 'churned']) AS sort_key FROM ${top_customers}),
ranked AS (
    SELECT
        *,
        dense_rank() OVER (
            PARTITION BY sort_key
            ORDER BY
                CASE sort_key WHEN 'name' THEN lower(name) WHEN 'region' THEN lower(region) END,
                CASE sort_key WHEN 'total_spend' THEN round(total_spend, 4) WHEN 'churned' THEN churned::DOUBLE END
        ) AS key_rank
    FROM keyed
)
SELECT
    sort_key,
    sort_dir,
    row_number() OVER (
        PARTITION BY sort_key, sort_dir
        ORDER BY if(sort_dir = 'asc', key_rank, -key_rank), round(total_spend, 4) DESC, customer_id
    )::INTEGER AS position,
    customer_id,
    name,
    region,
    total_spend,
    churned
FROM (SELECT *, unnest(['asc', 'desc']) AS sort_dir FROM ranked)
