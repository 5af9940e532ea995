-- The oldest document of each product id.
SELECT * FROM shop_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY doc_id) = 1
