WITH earners AS (
    SELECT product_id, sum(amount) AS revenue
    FROM (${sales}) WHERE product_id IS NOT NULL
    GROUP BY product_id HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(revenue) OVER best_first AS so_far,
           sum(revenue) OVER () AS whole
    FROM earners
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, place, so_far::DOUBLE / whole AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < whole * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
