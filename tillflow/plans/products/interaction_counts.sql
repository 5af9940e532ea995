SELECT product_id, count(*) FILTER (interaction_type = 'wishlist_addition') AS wishlist_count,
       count(*) FILTER (interaction_type = 'review') AS review_count,
       count(*) FILTER (interaction_type = 'rating') AS rating_count,
       count(*) - wishlist_count - review_count - rating_count AS other_count,
       count(DISTINCT customer_id) AS customer_count
FROM (SELECT DISTINCT * FROM user_interactions) WHERE product_id IS NOT NULL
GROUP BY product_id
