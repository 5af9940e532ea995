WITH reviews AS (
    SELECT DISTINCT interaction_id, category, details
    FROM user_interactions JOIN (${first_products}) USING (product_id)
    WHERE interaction_type = 'review' AND details IS NOT NULL AND category IS NOT NULL
), words AS (
    SELECT category, term, count(DISTINCT interaction_id) AS review_count
    FROM (SELECT *, lower(unnest(regexp_extract_all(details, '\p{L}+'))) AS term FROM reviews)
    GROUP BY ALL
), shares AS (
    SELECT *, review_count * (SELECT count(*) FROM reviews) AS observed,
           size * sum(review_count) OVER (PARTITION BY term) AS expected
    FROM words JOIN (SELECT category, count(*) AS size FROM reviews GROUP BY category) USING (category)
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY review_count DESC, term)::INT AS place,
       term, review_count, observed / expected AS lift
FROM shares WHERE 2 * observed >= 3 * expected
QUALIFY place <= 20
