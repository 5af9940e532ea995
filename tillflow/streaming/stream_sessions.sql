WITH marked AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time) AS pause
    FROM (${on_time_views}) WHERE customer_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY customer_id ORDER BY event_time) AS visit
    FROM marked
)
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS view_count,
       coalesce(sum(view_duration), 0)::BIGINT AS view_seconds
FROM numbered
GROUP BY customer_id, visit
HAVING session_end + INTERVAL 90 MINUTE < (SELECT max(event_time) FROM marked)
