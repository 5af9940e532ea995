WITH events AS (
    SELECT date_time AS happened, product_id, customer_id, false AS is_view, status, quantity, amount
    FROM (SELECT DISTINCT * EXCLUDE (doc_id, processing_time) FROM (${purchases}))
    UNION ALL
    SELECT event_time, product_id, customer_id, true, NULL, NULL, NULL
    FROM (SELECT DISTINCT * EXCLUDE (doc_id, processing_time) FROM product_views)
), keyed AS (
    SELECT *, unnest(['day', 'product', 'customer']) AS subject,
           unnest([happened::DATE::VARCHAR, product_id::VARCHAR, customer_id::VARCHAR]) AS subject_key
    FROM events
)
SELECT subject, subject_key, count(*) FILTER (is_view) AS view_count,
       count(*) FILTER (NOT is_view) AS transaction_count, count(*) FILTER (status = 'completed') AS sale_count,
       coalesce(sum(quantity) FILTER (status = 'completed'), 0)::BIGINT AS units,
       coalesce(sum(amount) FILTER (status = 'completed'), 0) AS revenue
FROM keyed WHERE subject_key IS NOT NULL
GROUP BY ALL
