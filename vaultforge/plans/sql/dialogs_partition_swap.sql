-- Rows and NULL types per side and day after exchanging January 2022.
WITH d AS (
    SELECT CAST(message_ts AS DATE) AS part_day, message_type,
           coalesce(CAST(message_ts AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2022-01-31', FALSE) AS swapped
    FROM dialogs
)
SELECT 'a' AS side, part_day, count(*) AS n_rows,
       count(*) FILTER (WHERE message_type IS NULL AND NOT swapped) AS null_types
FROM d GROUP BY part_day
UNION ALL
SELECT 'b', part_day, count(*), count(*) FILTER (WHERE message_type IS NULL AND swapped)
FROM d GROUP BY part_day
