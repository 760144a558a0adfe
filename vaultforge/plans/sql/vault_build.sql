-- Row count of each of the fourteen vault tables.
SELECT 'h_users' AS table_name, (SELECT count(DISTINCT id) FROM chat_users) AS row_count
UNION ALL
SELECT 'h_groups' AS table_name, (SELECT count(DISTINCT id) FROM chat_groups) AS row_count
UNION ALL
SELECT 'h_dialogs' AS table_name, (SELECT count(DISTINCT message_id) FROM dialogs) AS row_count
UNION ALL
SELECT 'l_user_message' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT message_from, message_id FROM dialogs WHERE message_id IS NOT NULL AND message_from IN (SELECT id FROM chat_users))) AS row_count
UNION ALL
SELECT 'l_groups_dialogs' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT message_id, message_group FROM dialogs WHERE message_id IS NOT NULL AND message_group IN (SELECT id FROM chat_groups))) AS row_count
UNION ALL
SELECT 'l_admins' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT id, admin_id FROM chat_groups WHERE admin_id IN (SELECT id FROM chat_users))) AS row_count
UNION ALL
SELECT 'l_user_group_activity' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT user_id, group_id FROM group_log WHERE user_id IN (SELECT id FROM chat_users) AND group_id IN (SELECT id FROM chat_groups))) AS row_count
UNION ALL
SELECT 's_admins' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT id, admin_id FROM chat_groups WHERE admin_id IN (SELECT id FROM chat_users))) AS row_count
UNION ALL
SELECT 's_group_name' AS table_name, (SELECT count(*) FROM chat_groups WHERE id IS NOT NULL) AS row_count
UNION ALL
SELECT 's_group_private_status' AS table_name, (SELECT count(*) FROM chat_groups WHERE id IS NOT NULL) AS row_count
UNION ALL
SELECT 's_dialog_info' AS table_name, (SELECT count(*) FROM dialogs WHERE message_id IS NOT NULL) AS row_count
UNION ALL
SELECT 's_user_socdem' AS table_name, (SELECT count(*) FROM chat_users WHERE id IS NOT NULL) AS row_count
UNION ALL
SELECT 's_user_chatinfo' AS table_name, (SELECT count(*) FROM chat_users WHERE id IS NOT NULL) AS row_count
UNION ALL
SELECT 's_auth_history' AS table_name, (SELECT count(*) FROM group_log WHERE user_id IN (SELECT id FROM chat_users) AND group_id IN (SELECT id FROM chat_groups)) AS row_count
