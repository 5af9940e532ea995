WITH events AS (
    SELECT DISTINCT * EXCLUDE (msg_partition, msg_offset) RENAME (date_time AS event_time) FROM (${accepted_purchases})
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (msg_partition, msg_offset) FROM (${accepted_views})
), filed AS (
    SELECT *, status = 'completed' AS is_sale,
           unnest(['sales_trends', 'product_popularity', 'customer_behaviour']) AS collection_name,
           unnest([event_time::DATE::VARCHAR, product_id::VARCHAR, customer_id::VARCHAR]) AS document_key
    FROM events
)
SELECT collection_name, document_key, count(view_id) AS view_count,
       coalesce(sum(view_duration), 0)::BIGINT AS view_seconds, count(transaction_id) AS transaction_count,
       count(*) FILTER (is_sale) AS sale_count, coalesce(sum(quantity) FILTER (is_sale), 0)::BIGINT AS units,
       coalesce(sum(price::DECIMAL(38,2) * quantity) FILTER (is_sale), 0) AS revenue,
       count(DISTINCT customer_id) FILTER (is_sale) AS buyer_count, max(event_time) AS last_event
FROM filed
GROUP BY ALL
