SELECT date_trunc('month', date_time)::DATE AS event_month, count(*) AS row_count,
       count(DISTINCT product_id) AS product_count, min(date_time) AS first_event, max(date_time) AS last_event,
       coalesce(sum(price::DECIMAL(25,2) * quantity) FILTER (status = 'completed'), 0) AS revenue
FROM shop_transactions
GROUP BY ALL
