-- Joiners of each group and how many left again within 30, 90 and 365 days of their first add.
WITH users AS (SELECT DISTINCT id FROM chat_users WHERE id IS NOT NULL),
ev AS (
    SELECT * FROM group_log
    WHERE user_id IN (SELECT id FROM users) AND group_id IN (SELECT id FROM chat_groups)
),
fa AS (SELECT group_id, user_id, min(event_datetime) AS joined_at FROM ev WHERE event = 'add' GROUP BY 1, 2),
fl AS (
    SELECT fa.group_id, fa.user_id, min(ev.event_datetime) AS left_at
    FROM fa JOIN ev ON ev.group_id = fa.group_id AND ev.user_id = fa.user_id
    WHERE ev.event = 'leave' AND ev.event_datetime >= fa.joined_at
    GROUP BY 1, 2
),
j AS (
    SELECT fa.group_id, epoch_us(fl.left_at) - epoch_us(fa.joined_at) AS stay
    FROM fa LEFT JOIN fl USING (group_id, user_id)
)
SELECT (('0x' || substr(md5(CAST(group_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_group_id,
       group_id,
       count(*) AS joiners,
       count(*) FILTER (WHERE stay <= 30 * 86400000000) AS left_within_30d,
       count(*) FILTER (WHERE stay <= 90 * 86400000000) AS left_within_90d,
       count(*) FILTER (WHERE stay <= 365 * 86400000000) AS left_within_365d
FROM j
GROUP BY group_id
