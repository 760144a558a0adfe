-- NULL count of each required dialogs column.
SELECT 'message_id' AS column_name, count(*) FILTER (WHERE message_id IS NULL) AS null_rows FROM dialogs
UNION ALL SELECT 'message_ts', count(*) FILTER (WHERE message_ts IS NULL) FROM dialogs
UNION ALL SELECT 'message_from', count(*) FILTER (WHERE message_from IS NULL) FROM dialogs
UNION ALL SELECT 'message_to', count(*) FILTER (WHERE message_to IS NULL) FROM dialogs
