WITH checks AS (
    SELECT date_trunc('month', processing_time)::DATE AS stored_month, MAP {
        'transaction_id': transaction_id >= 1,
        'customer_id': customer_id >= 1,
        'product_id': product_id >= 1,
        'pname': pname <> '',
        'category': category IN ('Electronics', 'Books', 'Clothing', 'Home & Garden'),
        'price': price BETWEEN 10 AND 500,
        'supplier': supplier <> '',
        'quantity': quantity BETWEEN 1 AND 5,
        'date_time': date_time <= processing_time,
        'status': status IN ('completed', 'pending', 'canceled'),
        'payment_method': payment_method IN ('credit card', 'PayPal', 'bank transfer'),
        'country': CASE WHEN country IS NOT NULL THEN r.region IS NOT NULL END,
        'region': t.region = coalesce(r.region, '')
    } AS verdicts
    FROM shop_transactions t LEFT JOIN (${country_regions}) r USING (country)
)
SELECT stored_month, key AS field_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (NOT value) AS invalid_count
FROM (SELECT stored_month, unnest(map_entries(verdicts), recursive := true) FROM checks)
GROUP BY ALL
