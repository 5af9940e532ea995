WITH favourites AS (
    SELECT customer_id, category AS favourite_category
    FROM product_views WHERE category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1
)
SELECT customer_id, count(*) AS view_count, coalesce(sum(view_duration), 0)::BIGINT AS view_seconds,
       count(DISTINCT product_id) AS product_count, count(DISTINCT event_time::DATE) AS active_days,
       min(event_time) AS first_view, max(event_time) AS last_view, favourite_category
FROM product_views LEFT JOIN favourites USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
