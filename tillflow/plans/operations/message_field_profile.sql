WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY source_table) AS messages FROM (${message_objects}) WHERE body IS NOT NULL
), members AS (
    SELECT source_table, messages, msg_time, key, type, value::VARCHAR AS token
    FROM objects, json_each(body)
    QUALIFY row_number() OVER (PARTITION BY source_table, msg_partition, msg_offset, key ORDER BY id DESC) = 1
)
SELECT source_table, key AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(type)
            WHEN regexp_full_match(token, '-?\d+') THEN 'integer' ELSE 'float' END AS json_type,
       count(*) AS message_count, count(*) / any_value(messages) AS share,
       min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM members
GROUP BY ALL
