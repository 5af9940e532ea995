SELECT DISTINCT * FROM system_logs WHERE event_time IS NOT NULL AND log_level IN ('INFO', 'WARNING', 'ERROR')
