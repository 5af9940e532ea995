SELECT date_trunc('hour', event_time) AS window_start, count(*) FILTER (log_level = 'INFO') AS info_count,
       count(*) FILTER (log_level = 'WARNING') AS warning_count, count(*) FILTER (log_level = 'ERROR') AS error_count,
       count(*) - info_count - warning_count - error_count AS other_count, error_count / count(*) AS error_rate
FROM (SELECT DISTINCT * FROM system_logs) WHERE event_time IS NOT NULL
GROUP BY window_start
