WITH sent AS (
    SELECT transaction_id, customer_id, product_id, pname, category, price, supplier, quantity,
           event_time AS date_time, status, payment_method, country, region
    FROM (${decoded_messages}) WHERE NOT is_view AND bad_fields = ''
    QUALIFY row_number() OVER (PARTITION BY transaction_id, event_time
                               ORDER BY msg_time, msg_partition, msg_offset) = 1
)
SELECT * EXCLUDE (processing_time), 'stored' AS origin FROM shop_transactions
UNION ALL
SELECT NULL, *, 'inserted' FROM sent ANTI JOIN shop_transactions USING (transaction_id, date_time)
