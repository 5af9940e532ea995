WITH alarming AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS slot, count(*) FILTER (log_level = 'ERROR') AS errors
    FROM (SELECT DISTINCT * FROM system_logs) WHERE event_time IS NOT NULL
    GROUP BY slot HAVING errors >= 3 AND errors * 4 >= count(*)
), incidents AS (
    SELECT min(slot) AS incident_start, max(slot) + INTERVAL 5 MINUTE AS incident_end,
           sum(errors)::BIGINT AS error_count
    FROM (SELECT *, slot - row_number() OVER (ORDER BY slot) * INTERVAL 5 MINUTE AS run FROM alarming)
    GROUP BY run
)
SELECT i.*, count(doc_id) AS transaction_count, count(*) FILTER (status = 'canceled') AS canceled_count,
       coalesce(sum(amount) FILTER (status = 'canceled'), 0) AS canceled_amount
FROM incidents i LEFT JOIN (${purchases}) ON date_time >= incident_start AND date_time < incident_end
GROUP BY ALL
