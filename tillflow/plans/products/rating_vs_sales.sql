SELECT p.category, floor(rating)::INT AS rating_band, count(DISTINCT p.product_id) AS product_count,
       count(DISTINCT s.product_id) AS sold_products, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(amount), 0) AS revenue, units / product_count AS units_per_product
FROM (${first_products}) p LEFT JOIN (${sales}) s ON s.product_id = p.product_id
GROUP BY p.category, rating_band
