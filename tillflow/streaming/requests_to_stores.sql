-- A purchase that lacks its product's name or price, or its quantity, is published but cannot be stored.
WITH outcomes AS (
    SELECT 'raw_purchases' AS source_table, raw.received_time,
           CASE WHEN sent.pname IS NOT NULL AND sent.price IS NOT NULL AND sent.quantity IS NOT NULL THEN 'stored'
                WHEN sent.transaction_id IS NOT NULL THEN 'published'
                WHEN raw.customer_id IS NULL THEN 'unreadable_customer_id'
                WHEN raw.date_time IS NULL THEN 'unreadable_date_time'
                ELSE 'unknown_product' END AS outcome
    FROM (${typed_purchase_requests}) AS raw LEFT JOIN (${numbered_purchases}) AS sent USING (request_id)
    UNION ALL
    SELECT 'raw_views', received_time,
           CASE WHEN (customer_id IN (SELECT customer_id FROM shop_customers)) IS NOT TRUE THEN 'unknown_customer'
                WHEN (product_id IN (SELECT product_id FROM shop_products)) IS NOT TRUE THEN 'unknown_product'
                WHEN event_time IS NULL THEN 'missing_event_time'
                ELSE 'stored' END
    FROM (SELECT DISTINCT * FROM raw_views)
)
SELECT source_table, received_time::DATE AS received_day, outcome, count(*) AS request_count
FROM outcomes
GROUP BY ALL
