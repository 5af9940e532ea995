SELECT s.doc_id AS sale_doc_id, s.customer_id, s.product_id, date_time, count(v.doc_id) AS view_count,
       first(v.doc_id ORDER BY event_time DESC, v.doc_id) AS view_doc_id,
       (epoch_us(date_time) - epoch_us(max(event_time))) / 1e6 AS delay_seconds
FROM (${sales}) s LEFT JOIN product_views v
  ON v.customer_id = s.customer_id AND v.product_id = s.product_id
 AND event_time BETWEEN date_time - INTERVAL 168 HOUR AND date_time
GROUP BY s.doc_id, s.customer_id, s.product_id, date_time
