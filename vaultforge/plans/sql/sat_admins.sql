-- Admin satellite: every admin link, admin since the group's registration.
WITH p AS (
    SELECT DISTINCT id AS group_id, admin_id AS user_id FROM chat_groups
    WHERE id IS NOT NULL AND admin_id IN (SELECT id FROM chat_users)
),
g AS (SELECT id AS group_id, min(registration_dt) AS registration_dt FROM chat_groups WHERE id IS NOT NULL GROUP BY id)
SELECT (('0x' || substr(md5(CAST(CAST((('0x' || substr(md5(CAST(p.group_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS VARCHAR) || '|' || CAST((('0x' || substr(md5(CAST(p.user_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS VARCHAR) AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_admin_id,
       p.group_id, p.user_id, TRUE AS is_admin, g.registration_dt AS admin_from,
       TIMESTAMP '2022-03-01 00:00:00' AS load_dt, 's3' AS load_src
FROM p JOIN g USING (group_id)
