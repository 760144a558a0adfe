-- Distinct messages and writers by month, sender country and group privacy, with all subtotals.
WITH rows AS (
    SELECT CAST(date_trunc('month', message_ts) AS DATE) AS month, country, is_private, message_id, message_from
    FROM dialogs
    JOIN (SELECT DISTINCT id, country FROM chat_users) u ON u.id = message_from
    JOIN (SELECT DISTINCT id, is_private FROM chat_groups) g ON g.id = message_group
    WHERE message_id IS NOT NULL
)
SELECT coalesce(nullif(concat_ws('+',
           CASE WHEN grouping(month) = 0 THEN 'month' END,
           CASE WHEN grouping(country) = 0 THEN 'country' END,
           CASE WHEN grouping(is_private) = 0 THEN 'privacy' END), ''), 'all') AS level,
       month, country, is_private,
       count(DISTINCT message_id) AS messages, count(DISTINCT message_from) AS writers
FROM rows
GROUP BY CUBE (month, country, is_private)
HAVING count(*) > 0
