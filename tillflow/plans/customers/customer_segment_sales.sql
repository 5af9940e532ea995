SELECT CASE WHEN age BETWEEN 18 AND 29 THEN '18-29' WHEN age BETWEEN 30 AND 44 THEN '30-44'
            WHEN age BETWEEN 45 AND 59 THEN '45-59' WHEN age BETWEEN 60 AND 70 THEN '60-70'
            ELSE 'unknown' END AS age_band,
       gender,
       CASE WHEN DATE '2025-01-01' - account_created BETWEEN 0 AND 364 THEN 'new'
            WHEN DATE '2025-01-01' - account_created >= 365 THEN 'established' ELSE 'unknown' END AS tenure,
       count(DISTINCT c.customer_id) AS customer_count, count(DISTINCT s.customer_id) AS buyer_count,
       count(s.doc_id) AS sale_count, coalesce(sum(amount), 0) AS revenue,
       revenue::DOUBLE / customer_count AS revenue_per_customer
FROM (${first_customers}) c LEFT JOIN (${sales}) s ON s.customer_id = c.customer_id
GROUP BY age_band, gender, tenure
