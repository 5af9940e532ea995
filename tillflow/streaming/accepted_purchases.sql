-- What ingest_transactions stores, less the processing time.
SELECT msg_partition, msg_offset, transaction_id, customer_id, product_id, pname, category, price, supplier,
       quantity, event_time AS date_time, status, payment_method, country, region
FROM (${decoded_messages}) WHERE NOT is_view AND bad_fields = ''
