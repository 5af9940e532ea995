-- What relay_interactions_and_logs returns, less the payload text.
SELECT DISTINCT 'user_interactions' AS source_table, interaction_id AS record_id,
       if(interaction_id IN (SELECT interaction_id FROM (${ingest_interactions})), 'stored', 'quarantined') AS outcome,
       event_time, customer_id, product_id, interaction_type, if(interaction_type = 'review', details, NULL) AS details
FROM user_interactions
UNION ALL BY NAME
SELECT DISTINCT 'system_logs' AS source_table, log_id AS record_id,
       if(log_id IN (SELECT log_id FROM (${ingest_system_logs})), 'stored', 'quarantined') AS outcome,
       event_time, log_level, message
FROM system_logs
