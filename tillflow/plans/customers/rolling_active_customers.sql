WITH active AS (
    SELECT * FROM (
        SELECT customer_id, event_time::DATE AS day FROM product_views
        UNION SELECT customer_id, date_time::DATE FROM shop_transactions
        UNION SELECT customer_id, event_time::DATE FROM user_interactions
    ) WHERE customer_id IS NOT NULL AND day IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_day FROM active
)
SELECT activity_day, count(DISTINCT customer_id) FILTER (day = activity_day) AS active_1d,
       count(DISTINCT customer_id) FILTER (day > activity_day - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_30d, active_1d / nullif(active_30d, 0) AS stickiness
FROM calendar LEFT JOIN active ON day BETWEEN activity_day - 29 AND activity_day
GROUP BY activity_day
