-- The hundred users who added the most distinct other users.
WITH users AS (SELECT DISTINCT id FROM chat_users WHERE id IS NOT NULL),
c AS (
    SELECT user_id_from AS user_id, count(DISTINCT user_id) AS added_users, count(DISTINCT group_id) AS n_groups
    FROM group_log
    WHERE event = 'add' AND user_id_from IN (SELECT id FROM users) AND user_id IN (SELECT id FROM users)
      AND user_id_from <> user_id
    GROUP BY user_id_from
)
SELECT CAST(row_number() OVER (ORDER BY added_users DESC, user_id) AS INTEGER) AS leader_rank,
       user_id, added_users, n_groups
FROM c
ORDER BY added_users DESC, user_id
LIMIT 100
