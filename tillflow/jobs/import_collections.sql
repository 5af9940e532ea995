-- The current documents of all four collections as typed rows. Prices and ratings pass through their text.
WITH exported AS (
    SELECT 'shop_customers' AS target_table, * RENAME (name AS customer_name, location AS address)
    FROM customer_documents
    UNION ALL BY NAME
    SELECT 'shop_products' AS target_table, * RENAME (name AS product_name) FROM product_documents
    UNION ALL BY NAME
    SELECT 'shop_transactions' AS target_table, * FROM transaction_documents
    UNION ALL BY NAME
    SELECT 'product_views' AS target_table, * FROM view_documents
), newest AS (
    FROM exported QUALIFY export_id = max(export_id) OVER (PARTITION BY target_table, _id)
)
SELECT target_table, _id AS object_id, row_number() OVER (PARTITION BY target_table ORDER BY _id) AS doc_id,
       transaction_id,
       TRY_CAST(regexp_extract(trim(view_id, ' '), '^[+-]?\d+$') AS BIGINT) AS view_id,
       TRY_CAST(regexp_extract(trim(customer_id, ' '), '^[+-]?\d+$') AS BIGINT) AS customer_id,
       TRY_CAST(regexp_extract(trim(product_id, ' '), '^[+-]?\d+$') AS BIGINT) AS product_id,
       customer_name, email, address, age, gender,
       TRY_CAST(regexp_extract(account_created, '^\d{4}-\d\d-\d\d$') AS DATE) AS account_created,
       product_name, cname, pname, category,
       TRY_CAST(TRY_CAST(regexp_extract(trim(price, ' '), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
                         AS DECIMAL(38,24)) AS DECIMAL(12,2)) AS price,
       supplier, TRY_CAST(TRY_CAST(rating::VARCHAR AS DECIMAL(38,24)) AS DECIMAL(2,1)) AS rating,
       quantity, date_time, status, payment_method, country, region, "timestamp" AS event_time, view_duration,
       processingTime AS processing_time
FROM newest
