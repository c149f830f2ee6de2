WITH bought AS (SELECT *, count(*) OVER (PARTITION BY product) AS buyers FROM ${products_bought}),
pairs AS (
    SELECT a.product, b.product AS other_product, a.buyers * b.buyers AS chances, count(*) AS shared_buyers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product <> b.product
    GROUP BY ALL
)
SELECT
    product,
    row_number() OVER (PARTITION BY product ORDER BY shared_buyers DESC, other_product)::INTEGER AS position,
    other_product,
    shared_buyers,
    shared_buyers * (SELECT count(DISTINCT customer_id) FROM bought) / chances AS lift
FROM pairs
QUALIFY position <= 10
