WITH buying AS (
    SELECT customer_id, count(*) AS purchases, sum(amount) FILTER (status = 'completed') AS spent,
           max(date_time) AS last_purchase,
           first(country ORDER BY date_time DESC, doc_id DESC)
               FILTER (country IS NOT NULL AND date_time IS NOT NULL) AS last_country
    FROM (${purchases})
    GROUP BY customer_id
), browsing AS (
    SELECT customer_id, count(*) AS seen, max(event_time) AS last_view FROM product_views GROUP BY customer_id
), engaging AS (
    SELECT customer_id, count(DISTINCT interaction_id) AS interactions, max(event_time) AS last_interaction
    FROM user_interactions
    GROUP BY customer_id
)
SELECT customer_id, doc_id IS NOT NULL AS registered, customer_name, account_created,
       coalesce(seen, 0) AS view_count, coalesce(purchases, 0) AS transaction_count,
       coalesce(interactions, 0) AS interaction_count, coalesce(spent, 0) AS spend,
       greatest(last_purchase, last_view, last_interaction) AS last_active, last_country
FROM (${first_customers})
FULL JOIN buying USING (customer_id) FULL JOIN browsing USING (customer_id) FULL JOIN engaging USING (customer_id)
WHERE customer_id IS NOT NULL
