-- Of the users who registered in a month, how many were active in it and in each later month.
WITH registered AS (
    SELECT id, date_trunc('month', min(registration_dt)) AS cohort
    FROM chat_users WHERE id IS NOT NULL AND registration_dt IS NOT NULL GROUP BY id
),
active AS (
    SELECT message_from AS id, date_trunc('month', message_ts) AS month FROM dialogs WHERE message_id IS NOT NULL
    UNION
    SELECT user_id, date_trunc('month', event_datetime) FROM group_log
),
counts AS (
    SELECT cohort, date_diff('month', cohort, month) AS month_no, count(*) AS a
    FROM active JOIN registered USING (id) WHERE month >= cohort GROUP BY ALL
),
sizes AS (SELECT cohort, count(*) AS n FROM registered GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(month_no AS INTEGER) AS month_no, n AS cohort_users, a AS active_users,
       CAST((a::HUGEINT * 2000000000000000000 + n) // (2 * n) AS DECIMAL(38, 0)) * CAST(0.000000000000000001 AS DECIMAL(38, 18)) AS retention
FROM counts JOIN sizes USING (cohort)
