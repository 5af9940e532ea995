WITH observations AS (
    SELECT product_id, event_time, arg_max(price, doc_id) AS price
    FROM product_views WHERE product_id IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY event_time)
              - row_number() OVER (PARTITION BY product_id, price ORDER BY event_time) AS run
    FROM observations
)
SELECT product_id, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY product_id ORDER BY min(event_time)) AS valid_to,
       price, count(*) AS observation_count
FROM runs
GROUP BY product_id, price, run
