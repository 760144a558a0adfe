-- Rows, earliest and latest time per calendar day of message_ts.
SELECT CAST(message_ts AS DATE) AS part_day, count(*) AS n_rows, min(message_ts) AS min_ts, max(message_ts) AS max_ts
FROM dialogs
GROUP BY 1
