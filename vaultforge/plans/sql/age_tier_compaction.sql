-- Rows per age tier for a clock of 2022-03-01.
WITH d AS (SELECT CAST(message_ts AS DATE) AS d FROM dialogs),
t AS (
    SELECT CASE WHEN 2022 - year(d) >= 2 THEN date_trunc('year', d)
                WHEN 12 * (2022 - year(d)) + 3 - month(d) >= 3 THEN date_trunc('month', d)
                ELSE d END AS tier_date,
           CASE WHEN d IS NULL THEN NULL
                WHEN 2022 - year(d) >= 2 THEN 'year'
                WHEN 12 * (2022 - year(d)) + 3 - month(d) >= 3 THEN 'month'
                ELSE 'day' END AS tier_kind
    FROM d
)
SELECT CAST(tier_date AS DATE) AS tier_date, tier_kind, count(*) AS n_rows FROM t GROUP BY 1, 2
