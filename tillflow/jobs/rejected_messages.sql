SELECT source_table, msg_partition, msg_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'malformed' ELSE 'invalid_field' END AS reason,
       CASE WHEN body IS NOT NULL THEN bad_fields END AS bad_fields,
       coalesce(octet_length(msg_value), 0)::INT AS payload_bytes
FROM (${decoded_messages}) d WHERE d.bad_fields <> ''
