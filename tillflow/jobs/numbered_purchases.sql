-- What publish_transactions sends, less the payload text.
SELECT request_id,
       (SELECT coalesce(max(transaction_id), 0) FROM shop_transactions) + row_number() OVER (ORDER BY request_id)
           AS transaction_id,
       customer_id, product_id, product_name AS pname, category, price, supplier, quantity, date_time, status,
       payment_method, country, coalesce(region, '') AS region
FROM (${typed_purchase_requests})
JOIN (${first_products}) USING (product_id)
LEFT JOIN (${country_regions}) USING (country)
WHERE customer_id IS NOT NULL AND date_time IS NOT NULL
