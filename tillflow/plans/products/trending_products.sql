WITH weekly AS (
    SELECT product_id, date_trunc('week', event_time)::DATE AS week_start, count(DISTINCT customer_id) AS viewers
    FROM product_views WHERE product_id IS NOT NULL AND customer_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), gains AS (
    SELECT w.week_start, w.product_id, w.viewers AS viewer_count, coalesce(p.viewers, 0) AS previous_viewers,
           viewer_count - previous_viewers AS gain
    FROM weekly w LEFT JOIN weekly p ON p.product_id = w.product_id AND p.week_start = w.week_start - 7
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, product_id)::INT AS place,
       product_id, viewer_count, previous_viewers, gain
FROM gains WHERE gain > 0
QUALIFY place <= 20
