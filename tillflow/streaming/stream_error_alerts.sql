SELECT time_bucket(INTERVAL 5 MINUTE, event_time) - back * INTERVAL 5 MINUTE AS window_start, count(*) AS log_count,
       count(*) FILTER (log_level = 'ERROR') AS error_count, error_count / log_count AS error_rate
FROM (SELECT *, unnest([0, 1]) AS back FROM (SELECT DISTINCT * FROM system_logs) WHERE event_time IS NOT NULL)
GROUP BY window_start
HAVING error_count >= 3 AND error_rate >= 0.25
