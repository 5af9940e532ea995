SELECT CASE grouping(region, country) WHEN 0 THEN 'country' WHEN 1 THEN 'region' ELSE 'total' END AS grain,
       region, country, count(*) AS sale_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(amount), 0) AS revenue
FROM (${sales})
GROUP BY ROLLUP (region, country)
HAVING count(*) > 0
