WITH history AS (
    SELECT product_id, date_time, arg_max(price, doc_id) AS price
    FROM shop_transactions WHERE price IS NOT NULL AND product_id IS NOT NULL AND date_time IS NOT NULL
    GROUP BY ALL
)
SELECT t.doc_id, t.product_id, t.date_time, coalesce(h.price, p.price) AS price,
       CASE WHEN h.price IS NOT NULL THEN 'history' WHEN p.price IS NOT NULL THEN 'catalog' ELSE 'none' END
           AS price_source
FROM shop_transactions t
ASOF LEFT JOIN history h ON h.product_id = t.product_id AND h.date_time <= t.date_time
LEFT JOIN (${first_products}) p ON p.product_id = t.product_id
WHERE t.price IS NULL
