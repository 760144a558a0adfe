-- Violating rows per check kind and table.
WITH u AS (SELECT DISTINCT id FROM chat_users WHERE id IS NOT NULL),
g AS (SELECT DISTINCT id FROM chat_groups WHERE id IS NOT NULL),
pk AS (
    SELECT 'chat_users' AS t, id AS k, count(*) AS n FROM chat_users GROUP BY id
    UNION ALL SELECT 'chat_groups', id, count(*) FROM chat_groups GROUP BY id
    UNION ALL SELECT 'dialogs', message_id, count(*) FROM dialogs GROUP BY message_id
    UNION ALL SELECT 'members', id, count(*) FROM members GROUP BY id
)
SELECT 'primary_key' AS kind, t AS table_name, CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) AS violating_rows
FROM pk GROUP BY t
UNION ALL SELECT 'foreign_key', 'dialogs', count(*) FILTER (WHERE
        (message_from IS NOT NULL AND message_from NOT IN (SELECT id FROM u))
     OR (message_to IS NOT NULL AND message_to NOT IN (SELECT id FROM u))
     OR (message_group IS NOT NULL AND message_group NOT IN (SELECT id FROM g))) FROM dialogs
UNION ALL SELECT 'foreign_key', 'chat_groups', count(*) FILTER (WHERE admin_id IS NOT NULL AND admin_id NOT IN (SELECT id FROM u)) FROM chat_groups
UNION ALL SELECT 'foreign_key', 'group_log', count(*) FILTER (WHERE
        (user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM u))
     OR (user_id_from IS NOT NULL AND user_id_from NOT IN (SELECT id FROM u))
     OR (group_id IS NOT NULL AND group_id NOT IN (SELECT id FROM g))) FROM group_log
UNION ALL SELECT 'check', 'chat_users', count(*) FILTER (WHERE age < 0 OR length(chat_name) > 200 OR length(country) > 200) FROM chat_users
UNION ALL SELECT 'check', 'chat_groups', count(*) FILTER (WHERE length(group_name) > 100) FROM chat_groups
UNION ALL SELECT 'check', 'dialogs', count(*) FILTER (WHERE length(message) > 1000) FROM dialogs
UNION ALL SELECT 'not_null', 'dialogs', count(*) FILTER (WHERE message_id IS NULL OR message_ts IS NULL OR message_from IS NULL OR message_to IS NULL) FROM dialogs
