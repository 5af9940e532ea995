-- What publish_product_views sends, less the payload text.
SELECT request_id,
       (SELECT coalesce(max(view_id), 0) FROM product_views) + row_number() OVER (ORDER BY request_id) AS view_id,
       customer_id, product_id, customer_name AS cname, product_name AS pname, category, price, supplier,
       event_time, view_duration
FROM (SELECT DISTINCT * FROM raw_views)
JOIN (${first_customers}) USING (customer_id)
JOIN (${first_products}) USING (product_id)
WHERE event_time IS NOT NULL
