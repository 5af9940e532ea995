WITH suppliers AS (
    SELECT supplier, count(*) AS sale_count, count(DISTINCT product_id) AS product_count,
           count(DISTINCT customer_id) AS buyer_count, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(amount), 0) AS revenue
    FROM (${sales})
    GROUP BY supplier
)
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS revenue_share,
       rank() OVER (ORDER BY revenue DESC) AS place
FROM suppliers
