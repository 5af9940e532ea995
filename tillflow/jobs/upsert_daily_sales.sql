SELECT date_time::DATE AS sale_day, country, count(*) AS sale_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(amount), 0) AS revenue, count(DISTINCT date_trunc('quarter', processing_time))::INT AS load_count,
       date_trunc('quarter', max(processing_time))::DATE AS last_load
FROM (${sales}) WHERE date_time IS NOT NULL
GROUP BY ALL
