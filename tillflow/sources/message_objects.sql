-- The messages of both topics; body is null unless the payload is one UTF-8 JSON object.
WITH messages AS (
    SELECT 'transaction_messages' AS source_table, * FROM transaction_messages
    UNION ALL
    SELECT 'view_messages', * FROM view_messages
), parsed AS (
    SELECT *, TRY_CAST(TRY(decode(msg_value)) AS JSON) AS document FROM messages
)
SELECT * EXCLUDE (document), CASE WHEN json_type(document) = 'OBJECT' THEN document END AS body FROM parsed
