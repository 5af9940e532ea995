SELECT time_bucket(INTERVAL 15 MINUTE, date_time) - back * INTERVAL 15 MINUTE AS window_start, region,
       count(*) AS sale_count, coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS revenue
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM (${on_time_sales}))
GROUP BY ALL
