SELECT * EXCLUDE (doc_id, processing_time), doc_id, processing_time, count(*) OVER same_id AS copy_count,
       count(DISTINCT (customer_id, product_id, date_time)) OVER same_id > 1 AS id_reused
FROM shop_transactions WHERE transaction_id IS NOT NULL
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY processing_time, doc_id) = 1
