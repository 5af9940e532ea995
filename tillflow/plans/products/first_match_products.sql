SELECT product_id, product_name, category, price, supplier, rating, doc_id, document_count, conflicting
FROM (${first_products}) JOIN (
    SELECT product_id, count(*) AS document_count,
           count(DISTINCT (product_name, category, price, supplier, rating)) > 1 AS conflicting
    FROM shop_products
    GROUP BY product_id
) USING (product_id)
