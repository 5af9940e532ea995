SELECT date_trunc('month', event_time)::DATE AS event_month, count(*) AS row_count,
       count(DISTINCT product_id) AS product_count, min(event_time) AS first_event, max(event_time) AS last_event,
       coalesce(sum(view_duration), 0)::BIGINT AS view_seconds
FROM product_views
GROUP BY ALL
