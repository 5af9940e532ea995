WITH events AS (
    SELECT min(doc_id) AS doc_id, view_id, min(doc_id) > min(min(doc_id)) OVER (PARTITION BY view_id) AS reissued
    FROM product_views WHERE view_id IS NOT NULL
    GROUP BY view_id, customer_id, product_id, event_time
)
SELECT doc_id, view_id AS old_view_id,
       if(reissued, max(view_id) OVER () + row_number() OVER (PARTITION BY reissued ORDER BY doc_id), view_id)
           AS new_view_id,
       reissued
FROM events
