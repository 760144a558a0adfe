-- Key values that are NULL or repeated, per declared primary key.
SELECT * FROM (
    SELECT 'chat_users' AS table_name, id AS key_value, count(*) AS n_rows FROM chat_users GROUP BY id
    UNION ALL SELECT 'chat_groups', id, count(*) FROM chat_groups GROUP BY id
    UNION ALL SELECT 'dialogs', message_id, count(*) FROM dialogs GROUP BY message_id
    UNION ALL SELECT 'members', id, count(*) FROM members GROUP BY id
) WHERE key_value IS NULL OR n_rows > 1
