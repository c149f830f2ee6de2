WITH latest AS (
    WITH orders_raw AS (FROM order_updates)
    SELECT order_id, customer_id, product, amount, order_date, status, update_id
    FROM ${orders_with_nulls}
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT *, NULL::BIGINT AS update_id FROM ${orders_with_nulls} ANTI JOIN latest USING (order_id)
UNION ALL
SELECT * FROM latest
