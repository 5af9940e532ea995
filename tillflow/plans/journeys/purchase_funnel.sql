WITH viewers AS (
    SELECT customer_id, product_id, min(event_time) AS since
    FROM product_views WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), wishers AS (
    SELECT customer_id, product_id, min(event_time) AS since
    FROM viewers p JOIN user_interactions USING (customer_id, product_id)
    WHERE interaction_type = 'wishlist_addition' AND event_time >= p.since
    GROUP BY ALL
), buyers AS (
    SELECT customer_id, product_id, min(date_time) AS since
    FROM wishers p JOIN shop_transactions USING (customer_id, product_id)
    WHERE status = 'completed' AND date_time >= p.since
    GROUP BY ALL
), authors AS (
    SELECT customer_id, product_id, min(event_time) AS since
    FROM buyers p JOIN user_interactions USING (customer_id, product_id)
    WHERE interaction_type = 'review' AND event_time >= p.since
    GROUP BY ALL
)
SELECT product_id, count(*) AS viewed, count(wishers.since) AS wished, count(buyers.since) AS bought,
       count(authors.since) AS reviewed
FROM viewers
LEFT JOIN wishers USING (customer_id, product_id)
LEFT JOIN buyers USING (customer_id, product_id)
LEFT JOIN authors USING (customer_id, product_id)
GROUP BY product_id
