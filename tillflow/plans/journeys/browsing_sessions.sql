WITH marked AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time) AS pause
    FROM product_views WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY customer_id ORDER BY event_time) AS visit
    FROM marked
), sessions AS (
    SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS view_count,
           count(DISTINCT product_id) AS product_count
    FROM numbered
    GROUP BY customer_id, visit
)
SELECT b.*, count(s.doc_id) AS sale_count, coalesce(sum(amount), 0) AS revenue
FROM sessions b LEFT JOIN (${sales}) s
  ON s.customer_id = b.customer_id AND date_time BETWEEN session_start AND session_end + INTERVAL 30 MINUTE
GROUP BY ALL
