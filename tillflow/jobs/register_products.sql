SELECT feed_id,
       (SELECT coalesce(max(product_id), 0) FROM shop_products) + row_number() OVER (ORDER BY feed_id) AS product_id,
       array_to_string(list_transform(
           regexp_extract_all(product_name, '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.'),
           lambda run: upper(run[1]) || lower(run[2:])), '') AS product_name,
       category, price, supplier, rating
FROM (${valid_feed_entries}) f WHERE f.product_id IS NULL AND f.product_name IS NOT NULL
