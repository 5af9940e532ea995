SELECT grain, if(grain = 'day', date_time::DATE, date_trunc('month', date_time)::DATE) AS period_start,
       count(*) AS sale_count, count(DISTINCT customer_id) AS buyer_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS revenue
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM (${sales}) WHERE date_time IS NOT NULL)
GROUP BY ALL
