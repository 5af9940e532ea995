WITH buying_days AS (
    SELECT DISTINCT customer_id, category, date_time::DATE AS day
    FROM (${sales}) WHERE customer_id IS NOT NULL AND date_time IS NOT NULL
), pauses AS (
    SELECT *, (day - lag(day) OVER (PARTITION BY customer_id, category ORDER BY day))::INT AS pause
    FROM buying_days
)
SELECT category, count(*) AS interval_count, count(DISTINCT customer_id) AS repeat_buyers, avg(pause) AS mean_days,
       list_sort(list(pause))[(count(*) + 1) // 2] AS median_days,
       list_sort(list(pause))[(9 * count(*) + 9) // 10] AS p90_days
FROM pauses WHERE pause IS NOT NULL
GROUP BY category
