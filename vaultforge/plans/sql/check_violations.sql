-- Rows breaking a declared check, per rule and key value; NULL passes.
SELECT 'users.age' AS rule, id AS key_value, count(*) AS n_rows FROM chat_users WHERE age < 0 GROUP BY id
UNION ALL SELECT 'users.chat_name', id, count(*) FROM chat_users WHERE length(chat_name) > 200 GROUP BY id
UNION ALL SELECT 'users.country', id, count(*) FROM chat_users WHERE length(country) > 200 GROUP BY id
UNION ALL SELECT 'groups.group_name', id, count(*) FROM chat_groups WHERE length(group_name) > 100 GROUP BY id
UNION ALL SELECT 'dialogs.message', message_id, count(*) FROM dialogs WHERE length(message) > 1000 GROUP BY message_id
