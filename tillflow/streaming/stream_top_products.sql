SELECT event_time::DATE AS event_day,
       row_number() OVER (PARTITION BY event_day ORDER BY count(*) DESC, product_id)::INT AS place,
       product_id, count(*) AS view_count
FROM product_views WHERE product_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY event_day, product_id
QUALIFY place <= 10
