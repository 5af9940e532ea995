WITH sales AS (
    SELECT country, date_time::DATE AS sale_day, amount
    FROM (${sales}) WHERE date_time IS NOT NULL AND country IS NOT NULL
), calendar AS (
    SELECT country,
           unnest((SELECT generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY) FROM sales))::DATE AS sale_day
    FROM (SELECT DISTINCT country FROM sales)
), daily AS (
    SELECT country, sale_day, coalesce(sum(amount), 0) AS revenue
    FROM calendar LEFT JOIN sales USING (country, sale_day)
    GROUP BY ALL
)
SELECT *, avg(revenue) OVER history::DOUBLE AS baseline, stddev_samp(revenue) OVER history AS deviation,
       CASE WHEN revenue > baseline + 3 * deviation THEN 'high'
            WHEN revenue < baseline - 3 * deviation THEN 'low' ELSE 'normal' END AS flag
FROM daily
WINDOW history AS (PARTITION BY country ORDER BY sale_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER history = 28
