-- Joiners, writers and writers per joiner for the ten oldest groups with an add.
WITH users AS (SELECT DISTINCT id FROM chat_users WHERE id IS NOT NULL),
grp AS (SELECT id AS group_id, registration_dt FROM chat_groups),
adds AS (
    SELECT DISTINCT l.group_id, l.user_id
    FROM group_log l
    WHERE l.event = 'add'
      AND l.user_id IN (SELECT id FROM users)
      AND l.group_id IN (SELECT group_id FROM grp)
),
joiners AS (SELECT group_id, count(*) AS cnt_added_users FROM adds GROUP BY group_id),
top AS (
    SELECT j.group_id, j.cnt_added_users
    FROM joiners j JOIN grp g USING (group_id)
    ORDER BY g.registration_dt NULLS LAST, j.group_id
    LIMIT 10
),
writers AS (
    SELECT d.message_group AS group_id,
           count(DISTINCT CASE WHEN d.message_from IN (SELECT id FROM users) THEN d.message_from END) AS w
    FROM dialogs d
    WHERE d.message_id IS NOT NULL AND d.message_group IS NOT NULL
    GROUP BY d.message_group
)
SELECT (('0x' || substr(md5(CAST(t.group_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_group_id,
       t.group_id,
       t.cnt_added_users,
       w.w AS cnt_users_in_group_with_messages,
       CASE WHEN w.w IS NOT NULL AND t.cnt_added_users > 0 THEN
           CAST((w.w::HUGEINT * 2000000000000000000 + t.cnt_added_users) // (2 * t.cnt_added_users) AS DECIMAL(38, 0))
           * CAST(0.000000000000000001 AS DECIMAL(38, 18))
       END AS group_conversion
FROM top t LEFT JOIN writers w USING (group_id)
ORDER BY group_conversion DESC NULLS LAST, t.group_id
