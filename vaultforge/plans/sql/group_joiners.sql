-- Distinct joiners of the ten oldest groups with an add, fewest first.
WITH users AS (SELECT DISTINCT id FROM chat_users WHERE id IS NOT NULL),
grp AS (SELECT id AS group_id, registration_dt FROM chat_groups),
adds AS (
    SELECT DISTINCT group_id, user_id FROM group_log
    WHERE event = 'add' AND user_id IN (SELECT id FROM users) AND group_id IN (SELECT group_id FROM grp)
),
joiners AS (SELECT group_id, count(*) AS cnt_added_users FROM adds GROUP BY group_id),
top AS (
    SELECT j.group_id, g.registration_dt, j.cnt_added_users
    FROM joiners j JOIN grp g USING (group_id)
    ORDER BY g.registration_dt NULLS LAST, j.group_id
    LIMIT 10
)
SELECT (('0x' || substr(md5(CAST(group_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_group_id,
       group_id, registration_dt, cnt_added_users
FROM top
ORDER BY cnt_added_users, group_id
