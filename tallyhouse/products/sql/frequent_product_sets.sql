WITH RECURSIVE bought AS ${products_bought},
base AS (SELECT count(DISTINCT customer_id) AS customers FROM bought),
singles AS (
    SELECT product, list(customer_id) AS own_buyers
    FROM bought
    GROUP BY product
    HAVING count(*) >= 10 AND count(*) * 100 >= (FROM base)
),
grown(product_set, buyers) AS (
    SELECT [product], own_buyers FROM singles
    UNION ALL
    SELECT list_append(product_set, product), list_intersect(buyers, own_buyers) AS shared
    FROM grown JOIN singles ON product > product_set[-1]
    WHERE len(shared) >= 10 AND len(shared) * 100 >= (FROM base)
)
SELECT product_set, len(buyers) AS num_buyers, len(buyers) / (FROM base) AS support
FROM grown
WHERE len(product_set) > 1
