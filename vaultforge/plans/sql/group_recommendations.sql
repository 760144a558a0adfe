-- Up to five groups for each user, scored by their likeness to the groups the user has joined.
WITH joined AS (
    SELECT DISTINCT user_id, group_id FROM group_log
    WHERE event = 'add' AND user_id IN (SELECT id FROM chat_users) AND group_id IN (SELECT id FROM chat_groups)
),
sizes AS (SELECT group_id, count(*) AS n FROM joined GROUP BY group_id),
shared AS (
    SELECT a.group_id AS g, b.group_id AS other, count(*) AS n_shared
    FROM joined a JOIN joined b ON a.user_id = b.user_id AND a.group_id != b.group_id GROUP BY ALL
),
unions AS (
    SELECT g, other, n_shared, x.n + y.n - n_shared AS n
    FROM shared JOIN sizes x ON x.group_id = g JOIN sizes y ON y.group_id = other
),
alike AS (
    SELECT g, other, (n_shared::HUGEINT * 2000000000000000000 + n) // (2 * n) AS similarity FROM unions
    QUALIFY row_number() OVER (PARTITION BY g ORDER BY similarity DESC, other) <= 20
),
scores AS (
    SELECT user_id, other, sum(similarity) AS score
    FROM joined JOIN alike ON g = joined.group_id
    WHERE NOT EXISTS (SELECT 1 FROM joined own WHERE own.user_id = joined.user_id AND own.group_id = other)
    GROUP BY ALL
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, other) AS INTEGER) AS place, other AS group_id,
       CAST(score AS DECIMAL(38, 0)) * CAST(0.000000000000000001 AS DECIMAL(38, 18)) AS score
FROM scores
QUALIFY place <= 5
