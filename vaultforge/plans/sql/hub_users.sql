-- Users hub: one row per user id, earliest registration time.
SELECT (('0x' || substr(md5(CAST(id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_user_id,
       id AS user_id,
       min(registration_dt) AS registration_dt,
       TIMESTAMP '2022-03-01 00:00:00' AS load_dt, 's3' AS load_src
FROM chat_users
WHERE id IS NOT NULL
GROUP BY id
