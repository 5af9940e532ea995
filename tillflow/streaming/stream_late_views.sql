SELECT doc_id, view_id, event_time, processing_time,
       max(event_time) OVER (ORDER BY processing_time
                             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS newest_seen,
       (epoch_us(newest_seen) - epoch_us(event_time)) / 1e6 AS behind_seconds
FROM product_views
QUALIFY event_time < newest_seen - INTERVAL 1 HOUR
