-- Messages and writers per group by whether the writer was a member at that time.
WITH ev AS (
    SELECT DISTINCT group_id, user_id, event_datetime AS t, event = 'add' AS joins
    FROM group_log
    WHERE event IN ('add', 'leave') AND event_datetime IS NOT NULL
      AND user_id IN (SELECT id FROM chat_users) AND group_id IN (SELECT id FROM chat_groups)
),
turns AS (
    SELECT * FROM ev
    QUALIFY joins != lag(joins, 1, false) OVER (PARTITION BY group_id, user_id ORDER BY t, joins)
),
after_turns AS (
    SELECT *, lead(t) OVER (PARTITION BY group_id, user_id ORDER BY t, joins) AS until FROM turns
),
periods AS (SELECT group_id, user_id, t AS since, until FROM after_turns WHERE joins),
messages AS (
    SELECT DISTINCT message_group AS g, message_from AS u, message_id, message_ts AS t
    FROM dialogs
    WHERE message_id IS NOT NULL AND message_ts IS NOT NULL
      AND message_from IN (SELECT id FROM chat_users) AND message_group IN (SELECT id FROM chat_groups)
),
judged AS (
    SELECT g, u, message_id, t,
           CASE WHEN bool_or(since <= t AND (until IS NULL OR t < until)) THEN 'member'
                WHEN bool_or(until <= t) THEN 'former'
                WHEN bool_or(since > t) THEN 'future'
                ELSE 'never' END AS membership
    FROM messages LEFT JOIN periods ON group_id = g AND user_id = u
    GROUP BY ALL
)
SELECT g AS group_id, membership, count(DISTINCT message_id) AS messages, count(DISTINCT u) AS writers
FROM judged GROUP BY ALL
