-- Groups whose admin is NULL or not a known user.
SELECT count(*) AS missing_admins_count
FROM chat_groups g LEFT JOIN (SELECT DISTINCT id FROM chat_users) u ON u.id = g.admin_id
WHERE u.id IS NULL
