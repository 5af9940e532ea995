-- Wishlist additions that say who wished for what and when, each once.
SELECT DISTINCT interaction_id, customer_id, product_id, event_time
FROM user_interactions
WHERE interaction_type = 'wishlist_addition'
  AND customer_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
