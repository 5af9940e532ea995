WITH totals AS (
    SELECT category, product_id, coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS revenue
    FROM (${sales}) WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT category, ranked_by,
       row_number() OVER (PARTITION BY category, ranked_by
                          ORDER BY if(ranked_by = 'units', units, revenue) DESC, product_id)::INT AS place,
       product_id, units, revenue
FROM (SELECT *, unnest(['units', 'revenue']) AS ranked_by FROM totals)
QUALIFY place <= 10
