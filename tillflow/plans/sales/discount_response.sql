WITH events AS (
    SELECT product_id, price, amount, false AS is_view FROM (${sales})
    UNION ALL
    SELECT product_id, price, NULL, true FROM product_views
), offers AS (
    SELECT p.category, e.amount, e.is_view,
           ((p.price - e.price) * 1000)::BIGINT AS saving, (p.price * 100)::BIGINT AS list_cents
    FROM events e JOIN (${first_products}) p USING (product_id)
    WHERE e.price IS NOT NULL AND p.price > 0
)
SELECT category, (saving // list_cents - (saving % list_cents < 0)::INT) * 10 AS discount_band,
       count(*) FILTER (is_view) AS view_count, count(*) FILTER (NOT is_view) AS sale_count,
       coalesce(sum(amount), 0) AS revenue, sale_count / nullif(view_count, 0) AS sales_per_view
FROM offers
GROUP BY category, discount_band
