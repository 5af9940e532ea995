SELECT request_id, v.product_id, received_time,
       CASE WHEN feed_id IS NOT NULL THEN 'feed' WHEN doc_id IS NOT NULL THEN 'catalog' ELSE 'unknown' END AS origin,
       feed_id, if(feed_id IS NULL, p.category, f.category) AS category,
       if(feed_id IS NULL, p.supplier, f.supplier) AS supplier,
       if(feed_id IS NULL, p.price, round_even(f.price, 2)::DECIMAL(12,2)) AS price
FROM raw_views v
LEFT JOIN (${first_products}) p ON p.product_id = v.product_id
LEFT JOIN product_feed f ON f.product_id = v.product_id AND feed_time < date_trunc('day', received_time)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY feed_id DESC) = 1
