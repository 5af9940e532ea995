WITH monthly AS (
    SELECT region, category, date_trunc('month', date_time)::DATE AS sale_month, coalesce(sum(amount), 0) AS revenue
    FROM (${sales}) WHERE date_time IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, coalesce(p.revenue, 0) AS previous_revenue,
       (m.revenue - p.revenue)::DOUBLE / nullif(p.revenue, 0)::DOUBLE AS growth,
       m.revenue::DOUBLE / nullif(sum(m.revenue) OVER (PARTITION BY m.region, m.sale_month), 0) AS region_share
FROM monthly m LEFT JOIN monthly p
  ON p.region IS NOT DISTINCT FROM m.region AND p.category IS NOT DISTINCT FROM m.category
 AND p.sale_month = m.sale_month - INTERVAL 1 MONTH
