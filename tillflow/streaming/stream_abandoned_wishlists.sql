SELECT w.*, event_time + INTERVAL 168 HOUR AS due_time
FROM (${distinct_wishes}) w ANTI JOIN (${sales}) s
  ON s.customer_id = w.customer_id AND s.product_id = w.product_id
 AND date_time BETWEEN event_time AND event_time + INTERVAL 168 HOUR
WHERE event_time + INTERVAL 169 HOUR < (SELECT max(date_time) FROM shop_transactions)
