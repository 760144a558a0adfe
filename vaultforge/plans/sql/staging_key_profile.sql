-- Row count beside distinct key count per staging dataset.
SELECT 'users' AS dataset, count(*) AS total_rows, count(DISTINCT id) AS distinct_keys FROM chat_users
UNION ALL SELECT 'groups', count(*), count(DISTINCT id) FROM chat_groups
UNION ALL SELECT 'dialogs', count(*), count(DISTINCT message_id) FROM dialogs
