SELECT 'shop_customers' AS source_table, coalesce(max(customer_id), 0) AS last_id, count(*) AS document_count,
       count(*) - count(customer_id) AS null_ids, count(DISTINCT customer_id) AS distinct_ids
FROM shop_customers
UNION ALL
SELECT 'shop_products', coalesce(max(product_id), 0), count(*), count(*) - count(product_id),
       count(DISTINCT product_id)
FROM shop_products
UNION ALL
SELECT 'shop_transactions', coalesce(max(transaction_id), 0), count(*), count(*) - count(transaction_id),
       count(DISTINCT transaction_id)
FROM shop_transactions
UNION ALL
SELECT 'product_views', coalesce(max(view_id), 0), count(*), count(*) - count(view_id), count(DISTINCT view_id)
FROM product_views
