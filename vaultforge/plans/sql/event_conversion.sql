-- Logged writers per logged adder for the ten oldest groups with an add.
WITH users AS (SELECT DISTINCT id FROM chat_users WHERE id IS NOT NULL),
grp AS (SELECT id AS group_id, registration_dt FROM chat_groups),
ev AS (
    SELECT group_id, user_id_from, event FROM group_log
    WHERE event IN ('add', 'message') AND user_id IN (SELECT id FROM users) AND group_id IN (SELECT group_id FROM grp)
),
top AS (
    SELECT g.group_id FROM grp g WHERE g.group_id IN (SELECT group_id FROM ev WHERE event = 'add')
    ORDER BY g.registration_dt NULLS LAST, g.group_id LIMIT 10
),
c AS (
    SELECT t.group_id,
           (SELECT count(DISTINCT e.user_id_from) FROM ev e WHERE e.group_id = t.group_id AND e.event = 'add') AS a,
           (SELECT count(DISTINCT e.user_id_from) FROM ev e WHERE e.group_id = t.group_id AND e.event = 'message') AS m
    FROM top t
)
SELECT (('0x' || substr(md5(CAST(group_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_group_id,
       group_id,
       a AS cnt_added_users,
       m AS cnt_users_in_group_with_messages,
       CASE WHEN a > 0 THEN
           CAST((m::HUGEINT * 2000000000000000000 + a) // (2 * a) AS DECIMAL(38, 0)) * CAST(0.000000000000000001 AS DECIMAL(38, 18))
       END AS group_conversion
FROM c
ORDER BY group_conversion DESC NULLS LAST, group_id
