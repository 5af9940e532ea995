WITH latest AS (
    SELECT customer_id, date_time AS last_time, product_id AS last_product_id, status AS last_status
    FROM shop_transactions WHERE date_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY date_time DESC, doc_id DESC) = 1
)
SELECT customer_id, count(*) AS transaction_count, count(*) FILTER (status = 'completed') AS sale_count,
       coalesce(sum(amount) FILTER (status = 'completed'), 0) AS spend, last_time, last_product_id, last_status
FROM (${purchases}) LEFT JOIN latest USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
