WITH products AS (${first_products}), changes AS (
    SELECT * FROM (${valid_feed_entries}) WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY feed_id DESC) = 1
)
SELECT product_id, if(doc_id IS NULL, c.product_name, p.product_name) AS product_name, c.category, c.price,
       c.supplier, c.rating, if(doc_id IS NULL, 'inserted', 'updated') AS outcome, feed_id
FROM changes c LEFT JOIN products p USING (product_id)
UNION ALL
SELECT product_id, product_name, category, price, supplier, rating, 'kept', NULL
FROM products ANTI JOIN changes USING (product_id)
