-- The distinct products that each customer bought on each day.
SELECT DISTINCT customer_id, date_time::DATE AS day, product_id
FROM (${sales}) WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND date_time IS NOT NULL
