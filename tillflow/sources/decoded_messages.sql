-- The messages of both topics with their typed fields. bad_fields is empty if a message can be stored.
WITH tokens AS (
    SELECT *, source_table = 'view_messages' AS is_view,
           CASE WHEN is_view THEN body ->> 'timestamp' ELSE body ->> 'date_time' END AS time_text,
           CASE WHEN is_view THEN body ->> 'product_id' ELSE (body -> 'product_id')::VARCHAR END AS product_text
    FROM (${message_objects})
), fields AS (
    SELECT source_table, is_view, msg_partition, msg_offset, msg_time, msg_value, body,
           TRY_CAST(regexp_extract((body -> 'transaction_id')::VARCHAR, '^-?\d+$') AS BIGINT) AS transaction_id,
           TRY_CAST(regexp_extract(body ->> 'view_id', '^-?\d+$') AS BIGINT) AS view_id,
           TRY_CAST(regexp_extract(body ->> 'customer_id', '^-?\d+$') AS BIGINT) AS customer_id,
           TRY_CAST(regexp_extract(product_text, '^-?\d+$') AS BIGINT) AS product_id,
           TRY_CAST(regexp_extract((body -> 'quantity')::VARCHAR, '^-?\d+$') AS INT) AS quantity,
           TRY_CAST(regexp_extract((body -> 'view_duration')::VARCHAR, '^-?\d+$') AS INT) AS view_duration,
           TRY_CAST(body ->> 'price' AS DECIMAL(12,2)) AS price,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
                THEN TRY_CAST(time_text AS TIMESTAMP)
                WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN make_timestamp(epoch_us(TRY_CAST(time_text AS TIMESTAMPTZ))) END AS event_time,
           body ->> 'cname' AS cname, body ->> 'pname' AS pname, body ->> 'category' AS category,
           body ->> 'supplier' AS supplier, body ->> 'status' AS status,
           body ->> 'payment_method' AS payment_method, body ->> 'country' AS country, body ->> 'region' AS region
    FROM tokens
)
SELECT *, concat_ws(',',
           CASE WHEN is_view AND view_id IS NULL THEN 'view_id' END,
           CASE WHEN NOT is_view AND transaction_id IS NULL THEN 'transaction_id' END,
           CASE WHEN customer_id IS NULL THEN 'customer_id' END,
           CASE WHEN product_id IS NULL THEN 'product_id' END,
           CASE WHEN NOT is_view AND pname IS NULL THEN 'pname' END,
           CASE WHEN NOT is_view AND price IS NULL THEN 'price' END,
           CASE WHEN NOT is_view AND quantity IS NULL THEN 'quantity' END,
           CASE WHEN event_time IS NULL THEN if(is_view, 'timestamp', 'date_time') END) AS bad_fields
FROM fields
