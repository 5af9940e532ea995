WITH checks AS (
    SELECT date_trunc('month', processing_time)::DATE AS stored_month, MAP {
        'view_id': view_id >= 1,
        'customer_id': customer_id >= 1,
        'product_id': product_id >= 1,
        'cname': cname <> '',
        'pname': pname <> '',
        'category': category IN ('Electronics', 'Books', 'Clothing', 'Home & Garden'),
        'price': price BETWEEN 10 AND 500,
        'supplier': supplier <> '',
        'event_time': event_time <= processing_time,
        'view_duration': view_duration BETWEEN 1 AND 4
    } AS verdicts
    FROM product_views
)
SELECT stored_month, key AS field_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (NOT value) AS invalid_count
FROM (SELECT stored_month, unnest(map_entries(verdicts), recursive := true) FROM checks)
GROUP BY ALL
