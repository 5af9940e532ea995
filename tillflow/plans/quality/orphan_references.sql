WITH events AS (
    SELECT 'shop_transactions' AS source_table, customer_id, product_id, date_time AS seen FROM shop_transactions
    UNION ALL SELECT 'product_views', customer_id, product_id, event_time FROM product_views
    UNION ALL SELECT 'user_interactions', customer_id, product_id, event_time FROM user_interactions
), orphans AS (
    SELECT source_table, 'customer_id' AS id_column, customer_id AS missing_id, seen
    FROM events ANTI JOIN shop_customers USING (customer_id)
    UNION ALL
    SELECT source_table, 'product_id', product_id, seen FROM events ANTI JOIN shop_products USING (product_id)
)
SELECT source_table, id_column, missing_id, count(*) AS row_count, min(seen) AS first_seen, max(seen) AS last_seen
FROM orphans WHERE missing_id IS NOT NULL
GROUP BY ALL
