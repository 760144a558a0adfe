-- Joiners, those of them who wrote, and the ratio, per group and month of joining.
WITH joiners AS (
    SELECT group_id, user_id, CAST(date_trunc('month', min(event_datetime)) AS DATE) AS join_month
    FROM group_log
    WHERE event = 'add' AND user_id IN (SELECT id FROM chat_users) AND group_id IN (SELECT id FROM chat_groups)
    GROUP BY ALL
),
messages AS (SELECT message_group, message_from FROM dialogs WHERE message_id IS NOT NULL),
cohorts AS (
    SELECT group_id, join_month, count(*) AS n,
           CASE WHEN group_id IN (SELECT message_group FROM messages WHERE message_group IS NOT NULL) THEN
               count(*) FILTER (EXISTS (SELECT 1 FROM messages m WHERE m.message_group = group_id AND m.message_from = user_id))
           END AS w
    FROM joiners GROUP BY group_id, join_month
)
SELECT group_id, join_month, n AS cnt_added_users, w AS cnt_users_in_group_with_messages,
       CASE WHEN w IS NOT NULL THEN
           CAST((w::HUGEINT * 2000000000000000000 + n) // (2 * n) AS DECIMAL(38, 0)) * CAST(0.000000000000000001 AS DECIMAL(38, 18))
       END AS group_conversion
FROM cohorts
