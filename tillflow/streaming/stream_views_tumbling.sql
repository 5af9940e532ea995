WITH on_time AS (${on_time_views})
SELECT date_trunc('hour', event_time) AS window_start, category, count(*) AS view_count,
       coalesce(sum(view_duration), 0)::BIGINT AS view_seconds
FROM on_time WHERE window_start + INTERVAL 2 HOUR <= (SELECT max(event_time) FROM on_time)
GROUP BY ALL
