WITH sales AS (
    SELECT *, date_trunc('month', min(date_time) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM (${sales}) WHERE customer_id IS NOT NULL AND date_time IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, date_time::DATE)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS buyer_count, buyer_count / cohort_size AS retention,
       coalesce(sum(amount), 0) AS revenue
FROM sales JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
