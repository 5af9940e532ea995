-- The imported collections take the place of the two master tables in the statements included below.
WITH imported AS (${import_collections}),
shop_customers AS (FROM imported WHERE target_table = 'shop_customers'),
shop_products AS (FROM imported WHERE target_table = 'shop_products'),
customers AS (
    SELECT customer_id, customer_name, NULL AS known_from FROM (${first_customers})
    UNION ALL
    SELECT customer_id, customer_name, account_created::TIMESTAMP FROM (${register_customers})
), products AS (
    SELECT product_id, product_name, price, NULL AS known_from FROM (${first_products})
    UNION ALL
    SELECT product_id, product_name, price, feed_time
    FROM (${register_products}) JOIN (SELECT DISTINCT feed_id, feed_time FROM product_feed) USING (feed_id)
), judged AS (
    SELECT r.*, customer_name, product_name, price,
           CASE WHEN c.customer_id IS NULL OR c.known_from > received_time THEN 'unknown_customer'
                WHEN p.product_id IS NULL OR p.known_from > received_time THEN 'unknown_product'
                WHEN event_time IS NULL THEN 'no_time' ELSE 'published' END AS outcome
    FROM (SELECT DISTINCT * FROM raw_views) r
    LEFT JOIN customers c ON c.customer_id = r.customer_id
    LEFT JOIN products p ON p.product_id = r.product_id
)
SELECT request_id, customer_id, product_id, outcome,
       (SELECT coalesce(max(view_id), 0) FROM imported) + row_number() OVER (ORDER BY request_id) AS view_id,
       customer_name AS cname, product_name AS pname, price
FROM judged WHERE outcome = 'published'
UNION ALL BY NAME
SELECT request_id, customer_id, product_id, outcome FROM judged WHERE outcome <> 'published'
