SELECT row_number() OVER (ORDER BY count(*) DESC, product_id)::INT AS place, product_id, product_name,
       count(*) AS view_count, count(DISTINCT customer_id) AS viewer_count,
       coalesce(sum(view_duration), 0)::BIGINT AS view_seconds, avg(view_duration) AS mean_seconds
FROM product_views LEFT JOIN (${first_products}) USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id, product_name
QUALIFY place <= 100
