WITH events AS (
    SELECT product_id, customer_id, true AS is_view FROM product_views
    UNION ALL
    SELECT product_id, customer_id, false FROM (${sales})
)
SELECT product_id, count(*) FILTER (is_view) AS view_count, count(*) FILTER (NOT is_view) AS sale_count,
       count(DISTINCT customer_id) FILTER (is_view) AS viewer_count,
       count(DISTINCT customer_id) FILTER (NOT is_view) AS buyer_count,
       viewer_count + buyer_count - count(DISTINCT customer_id) AS viewing_buyers,
       sale_count / nullif(view_count, 0) AS sales_per_view
FROM events WHERE product_id IS NOT NULL
GROUP BY product_id
