WITH events AS (
    SELECT date_time::DATE AS event_day, category, false AS is_view, status = 'completed' AS is_sale, price, quantity
    FROM (SELECT DISTINCT * EXCLUDE (msg_partition, msg_offset) FROM (${accepted_purchases}))
    UNION ALL
    SELECT event_time::DATE, category, true, false, NULL, NULL
    FROM (SELECT DISTINCT * EXCLUDE (msg_partition, msg_offset) FROM (${accepted_views}))
)
SELECT event_day, category, count(*) FILTER (is_view) AS view_count,
       count(*) FILTER (NOT is_view) AS transaction_count, count(*) FILTER (is_sale) AS sale_count,
       coalesce(sum(quantity) FILTER (is_sale), 0)::BIGINT AS units,
       coalesce(sum(price::DECIMAL(38,2) * quantity) FILTER (is_sale), 0) AS revenue
FROM events
GROUP BY ALL
