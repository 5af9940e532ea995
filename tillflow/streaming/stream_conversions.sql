SELECT v.doc_id AS view_doc_id, s.doc_id AS sale_doc_id, customer_id, product_id, event_time, date_time, amount
FROM (${on_time_views}) v JOIN (${on_time_sales}) s USING (customer_id, product_id)
WHERE date_time BETWEEN event_time AND event_time + INTERVAL 1 HOUR
