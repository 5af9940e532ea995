-- Completed purchases with their value.
SELECT * FROM (${purchases}) WHERE status = 'completed'
