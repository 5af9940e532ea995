WITH buyers AS (
    SELECT customer_id, (max(max(date_time::DATE)) OVER () - max(date_time::DATE))::INT AS recency_days,
           count(*) AS frequency, coalesce(sum(amount), 0) AS spend
    FROM (${sales}) WHERE customer_id IS NOT NULL AND date_time IS NOT NULL
    GROUP BY customer_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
