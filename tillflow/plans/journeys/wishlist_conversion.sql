WITH waits AS (
    SELECT w.product_id, event_time, (epoch_us(min(date_time)) - epoch_us(event_time)) / 3.6e9 AS waited
    FROM (${distinct_wishes}) w LEFT JOIN (${sales}) s
      ON s.customer_id = w.customer_id AND s.product_id = w.product_id
     AND date_time BETWEEN event_time AND event_time + INTERVAL 720 HOUR
    GROUP BY interaction_id, w.product_id, event_time
)
SELECT category, date_trunc('month', event_time)::DATE AS wish_month, count(*) AS wish_count,
       count(waited) AS converted_count, converted_count / wish_count AS conversion_rate, avg(waited) AS mean_hours
FROM waits LEFT JOIN (${first_products}) USING (product_id)
GROUP BY category, wish_month
