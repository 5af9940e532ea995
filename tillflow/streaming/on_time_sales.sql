-- Sales that were stored at most an hour after they happened.
SELECT * FROM (${sales}) WHERE processing_time <= date_time + INTERVAL 1 HOUR
