SELECT customer_id, product_id, count(*) AS view_count, coalesce(sum(view_duration), 0)::BIGINT AS view_seconds,
       max(event_time) AS last_view
FROM product_views ANTI JOIN (${sales}) USING (customer_id, product_id)
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
