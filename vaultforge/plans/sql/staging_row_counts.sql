-- Row count of every staging and member table.
SELECT 'chat_users' AS table_name, count(*) AS row_count FROM chat_users
UNION ALL SELECT 'chat_groups', count(*) FROM chat_groups
UNION ALL SELECT 'dialogs', count(*) FROM dialogs
UNION ALL SELECT 'group_log', count(*) FROM group_log
UNION ALL SELECT 'members', count(*) FROM members
UNION ALL SELECT 'members_inc', count(*) FROM members_inc
