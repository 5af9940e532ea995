WITH sent AS (
    SELECT *, if(is_view, view_id, transaction_id) AS event_id,
           count(*) OVER (PARTITION BY source_table, event_id, event_time) AS message_count
    FROM (${decoded_messages}) WHERE bad_fields = ''
    QUALIFY row_number() OVER (PARTITION BY source_table, event_id, event_time
                               ORDER BY msg_time, msg_partition, msg_offset) = 1
), stored AS (
    SELECT false AS is_view, * RENAME (transaction_id AS event_id, date_time AS event_time) FROM shop_transactions
    UNION ALL BY NAME
    SELECT true AS is_view, * RENAME (view_id AS event_id) FROM product_views
), compared AS (
    SELECT is_view, event_id, event_time, count(*) AS documents, nullif(concat_ws(',',
           if(bool_or(m.customer_id IS DISTINCT FROM d.customer_id), 'customer_id', NULL),
           if(bool_or(m.product_id IS DISTINCT FROM d.product_id), 'product_id', NULL),
           if(bool_or(m.cname IS DISTINCT FROM d.cname) AND is_view, 'cname', NULL),
           if(bool_or(m.pname IS DISTINCT FROM d.pname), 'pname', NULL),
           if(bool_or(m.category IS DISTINCT FROM d.category), 'category', NULL),
           if(bool_or(m.price IS DISTINCT FROM d.price), 'price', NULL),
           if(bool_or(m.supplier IS DISTINCT FROM d.supplier), 'supplier', NULL),
           if(bool_or(m.view_duration IS DISTINCT FROM d.view_duration) AND is_view, 'view_duration', NULL),
           if(bool_or(m.quantity IS DISTINCT FROM d.quantity) AND NOT is_view, 'quantity', NULL),
           if(bool_or(m.status IS DISTINCT FROM d.status) AND NOT is_view, 'status', NULL),
           if(bool_or(m.payment_method IS DISTINCT FROM d.payment_method) AND NOT is_view, 'payment_method', NULL),
           if(bool_or(m.country IS DISTINCT FROM d.country) AND NOT is_view, 'country', NULL),
           if(bool_or(m.region IS DISTINCT FROM d.region) AND NOT is_view, 'region', NULL)), '') AS changed_fields
    FROM sent m JOIN stored d USING (is_view, event_id, event_time)
    GROUP BY is_view, event_id, event_time
)
SELECT source_table, event_id, event_time, message_count, coalesce(documents, 0) AS document_count, changed_fields,
       CASE WHEN documents IS NULL THEN 'missing' WHEN changed_fields IS NOT NULL THEN 'altered'
            WHEN documents > 1 THEN 'doubled' ELSE 'intact' END AS finding
FROM sent LEFT JOIN compared USING (is_view, event_id, event_time)
