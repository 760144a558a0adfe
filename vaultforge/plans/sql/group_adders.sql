-- Distinct adders of the ten oldest groups with an add, most first.
WITH users AS (SELECT DISTINCT id FROM chat_users WHERE id IS NOT NULL),
grp AS (SELECT id AS group_id, registration_dt FROM chat_groups),
adds AS (
    SELECT group_id, user_id_from FROM group_log
    WHERE event = 'add' AND user_id IN (SELECT id FROM users) AND group_id IN (SELECT group_id FROM grp)
),
top AS (
    SELECT g.group_id FROM grp g WHERE g.group_id IN (SELECT group_id FROM adds)
    ORDER BY g.registration_dt NULLS LAST, g.group_id LIMIT 10
)
SELECT (('0x' || substr(md5(CAST(t.group_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_group_id,
       t.group_id,
       (SELECT count(DISTINCT a.user_id_from) FROM adds a WHERE a.group_id = t.group_id) AS cnt_added_users
FROM top t
ORDER BY cnt_added_users DESC, t.group_id
