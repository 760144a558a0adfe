-- Logged events present more than once with identical fields.
SELECT group_id, user_id, user_id_from, event, event_datetime, count(*) AS copies
FROM group_log
GROUP BY ALL
HAVING count(*) > 1
