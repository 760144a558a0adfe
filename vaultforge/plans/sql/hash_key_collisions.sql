-- Hash values of hubs and links that stand for two or more business keys; expected empty.
WITH k AS (
    SELECT DISTINCT 'h_users' AS table_name, (('0x' || substr(md5(CAST(id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk, CAST(id AS VARCHAR) AS bk FROM chat_users WHERE id IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'h_groups' AS table_name, (('0x' || substr(md5(CAST(id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk, CAST(id AS VARCHAR) AS bk FROM chat_groups WHERE id IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'h_dialogs' AS table_name, (('0x' || substr(md5(CAST(message_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk, CAST(message_id AS VARCHAR) AS bk FROM dialogs WHERE message_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'l_user_message' AS table_name, (('0x' || substr(md5(CAST(CAST((('0x' || substr(md5(CAST(message_from AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS VARCHAR) || '|' || CAST((('0x' || substr(md5(CAST(message_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS VARCHAR) AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk, CAST(message_from AS VARCHAR) || '|' || CAST(message_id AS VARCHAR) AS bk FROM dialogs WHERE message_from IS NOT NULL AND message_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'l_groups_dialogs' AS table_name, (('0x' || substr(md5(CAST(CAST((('0x' || substr(md5(CAST(message_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS VARCHAR) || '|' || CAST((('0x' || substr(md5(CAST(message_group AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS VARCHAR) AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk, CAST(message_id AS VARCHAR) || '|' || CAST(message_group AS VARCHAR) AS bk FROM dialogs WHERE message_id IS NOT NULL AND message_group IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'l_admins' AS table_name, (('0x' || substr(md5(CAST(CAST((('0x' || substr(md5(CAST(id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS VARCHAR) || '|' || CAST((('0x' || substr(md5(CAST(admin_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS VARCHAR) AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk, CAST(id AS VARCHAR) || '|' || CAST(admin_id AS VARCHAR) AS bk FROM chat_groups WHERE id IS NOT NULL AND admin_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'l_user_group_activity' AS table_name, (('0x' || substr(md5(CAST(CAST((('0x' || substr(md5(CAST(user_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS VARCHAR) || '|' || CAST((('0x' || substr(md5(CAST(group_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS VARCHAR) AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk, CAST(user_id AS VARCHAR) || '|' || CAST(group_id AS VARCHAR) AS bk FROM group_log WHERE user_id IS NOT NULL AND group_id IS NOT NULL
)
SELECT table_name, hk, count(DISTINCT bk) AS n_keys
FROM k
GROUP BY table_name, hk
HAVING count(DISTINCT bk) > 1
