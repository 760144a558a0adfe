-- Joiners, writers and conversion for every group with an add.
WITH users AS (SELECT DISTINCT id FROM chat_users WHERE id IS NOT NULL),
grp AS (SELECT id AS group_id, registration_dt FROM chat_groups),
adds AS (
    SELECT DISTINCT group_id, user_id FROM group_log
    WHERE event = 'add' AND user_id IN (SELECT id FROM users) AND group_id IN (SELECT group_id FROM grp)
),
joiners AS (SELECT group_id, count(*) AS cnt_added_users FROM adds GROUP BY group_id),
writers AS (
    SELECT message_group AS group_id,
           count(DISTINCT CASE WHEN message_from IN (SELECT id FROM users) THEN message_from END) AS w
    FROM dialogs WHERE message_id IS NOT NULL AND message_group IS NOT NULL
    GROUP BY message_group
)
SELECT (('0x' || substr(md5(CAST(j.group_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_group_id,
       j.group_id, g.registration_dt, j.cnt_added_users,
       w.w AS cnt_users_in_group_with_messages,
       CASE WHEN w.w IS NOT NULL THEN
           CAST((w.w::HUGEINT * 2000000000000000000 + j.cnt_added_users) // (2 * j.cnt_added_users) AS DECIMAL(38, 0))
           * CAST(0.000000000000000001 AS DECIMAL(38, 18))
       END AS group_conversion
FROM joiners j JOIN grp g USING (group_id) LEFT JOIN writers w USING (group_id)
