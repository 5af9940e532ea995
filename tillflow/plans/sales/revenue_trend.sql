WITH sales AS (${sales}), calendar AS (
    SELECT unnest(generate_series(min(date_time::DATE), max(date_time::DATE), INTERVAL 1 DAY))::DATE AS sale_day
    FROM sales
), daily AS (
    SELECT sale_day, coalesce(sum(amount), 0) AS revenue
    FROM calendar LEFT JOIN sales ON date_time::DATE = sale_day
    GROUP BY sale_day
)
SELECT sale_day, revenue, revenue - lag(revenue) OVER by_day AS revenue_change,
       revenue_change::DOUBLE / nullif(lag(revenue) OVER by_day, 0)::DOUBLE AS change_rate,
       sum(revenue) OVER by_day AS running_revenue,
       avg(revenue) OVER (ORDER BY sale_day ROWS 6 PRECEDING)::DOUBLE AS average_7d
FROM daily
WINDOW by_day AS (ORDER BY sale_day)
