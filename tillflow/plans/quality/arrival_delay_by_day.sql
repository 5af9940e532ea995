WITH events AS (
    SELECT 'shop_transactions' AS source_table, date_time AS happened, processing_time FROM shop_transactions
    UNION ALL SELECT 'product_views', event_time, processing_time FROM product_views
), delays AS (
    SELECT *, (epoch_us(processing_time) - epoch_us(happened)) / 1e6 AS delay FROM events WHERE happened IS NOT NULL
)
SELECT source_table, processing_time::DATE AS stored_day, count(*) AS row_count,
       count(*) FILTER (delay < 0) AS early_count, count(*) FILTER (delay > 3600) AS late_count,
       list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay,
       list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_delay, max(delay) AS max_delay
FROM delays
GROUP BY source_table, stored_day
