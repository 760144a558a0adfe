-- Non-NULL child values without a parent, per declared foreign key.
WITH u AS (SELECT DISTINCT id FROM chat_users WHERE id IS NOT NULL),
g AS (SELECT DISTINCT id FROM chat_groups WHERE id IS NOT NULL)
SELECT 'dialogs.message_from' AS fk, message_from AS missing_value, count(*) AS n_rows FROM dialogs
    WHERE message_from IS NOT NULL AND message_from NOT IN (SELECT id FROM u) GROUP BY 2
UNION ALL SELECT 'dialogs.message_to', message_to, count(*) FROM dialogs
    WHERE message_to IS NOT NULL AND message_to NOT IN (SELECT id FROM u) GROUP BY 2
UNION ALL SELECT 'chat_groups.admin_id', admin_id, count(*) FROM chat_groups
    WHERE admin_id IS NOT NULL AND admin_id NOT IN (SELECT id FROM u) GROUP BY 2
UNION ALL SELECT 'group_log.user_id', user_id, count(*) FROM group_log
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM u) GROUP BY 2
UNION ALL SELECT 'group_log.user_id_from', user_id_from, count(*) FROM group_log
    WHERE user_id_from IS NOT NULL AND user_id_from NOT IN (SELECT id FROM u) GROUP BY 2
UNION ALL SELECT 'dialogs.message_group', message_group, count(*) FROM dialogs
    WHERE message_group IS NOT NULL AND message_group NOT IN (SELECT id FROM g) GROUP BY 2
UNION ALL SELECT 'group_log.group_id', group_id, count(*) FROM group_log
    WHERE group_id IS NOT NULL AND group_id NOT IN (SELECT id FROM g) GROUP BY 2
