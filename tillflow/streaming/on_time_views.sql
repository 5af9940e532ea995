-- Views that were stored at most an hour after they happened.
SELECT * FROM product_views WHERE processing_time <= event_time + INTERVAL 1 HOUR
