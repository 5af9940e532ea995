WITH RECURSIVE products AS (
    SELECT product_id, list(customer_id || '/' || day) AS baskets
    FROM (${basket_items})
    GROUP BY product_id HAVING count(*) >= 3
), grown AS (
    SELECT [product_id] AS ids, baskets FROM products
    UNION ALL
    SELECT list_append(ids, product_id), list_intersect(g.baskets, p.baskets)
    FROM grown g JOIN products p ON product_id > ids[-1]
    WHERE len(list_intersect(g.baskets, p.baskets)) >= 3
), bundles AS (
    SELECT * FROM grown WHERE len(ids) >= 2
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, len(baskets) AS basket_count,
       NOT EXISTS (FROM bundles larger WHERE len(larger.ids) > len(b.ids) AND list_has_all(larger.ids, b.ids))
           AS maximal
FROM bundles b
