-- Event satellite: logged events on known user-group pairs.
WITH e AS (
    SELECT user_id, group_id, user_id_from, event, event_datetime
    FROM group_log
    WHERE user_id IN (SELECT id FROM chat_users) AND group_id IN (SELECT id FROM chat_groups)
)
SELECT (('0x' || substr(md5(CAST(CAST((('0x' || substr(md5(CAST(user_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS VARCHAR) || '|' || CAST((('0x' || substr(md5(CAST(group_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS VARCHAR) AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_l_user_group_activity,
       user_id, group_id, user_id_from, event, event_datetime AS event_dt,
       TIMESTAMP '2022-03-01 00:00:00' AS load_dt, 's3' AS load_src
FROM e
