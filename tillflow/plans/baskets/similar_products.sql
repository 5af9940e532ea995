WITH bought AS (
    SELECT customer_id, product_id, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (${sales}) WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY customer_id, product_id
)
SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id
                          ORDER BY count(*) * count(*) / b.buyers DESC, b.product_id)::INT AS place,
       b.product_id AS similar_id, count(*) AS shared_buyers, count(*) / sqrt(a.buyers * b.buyers) AS similarity
FROM bought a JOIN bought b USING (customer_id)
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING count(*) >= 2
QUALIFY place <= 5
