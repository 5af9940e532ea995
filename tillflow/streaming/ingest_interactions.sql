SELECT DISTINCT * REPLACE (CASE WHEN interaction_type = 'review' THEN details END AS details)
FROM user_interactions
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
  AND interaction_type IN ('wishlist_addition', 'review', 'rating')
