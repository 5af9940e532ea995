SELECT DISTINCT view_id, event_time, customer_id, product_id
FROM product_views WHERE view_id IS NOT NULL AND event_time IS NOT NULL
