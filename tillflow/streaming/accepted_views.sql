-- What ingest_product_views stores, less the processing time.
SELECT msg_partition, msg_offset, view_id, customer_id, product_id, cname, pname, category, price, supplier,
       event_time, view_duration
FROM (${decoded_messages}) WHERE is_view AND bad_fields = ''
