-- Four labelled referential counts with NOT IN semantics.
SELECT 'missing group admin info' AS info, count(*) AS missing_info_count FROM chat_groups WHERE admin_id IS NULL
UNION ALL SELECT 'missing sender info', count(*) FROM dialogs WHERE message_from NOT IN (SELECT id FROM chat_users)
UNION ALL SELECT 'missing receiver info', count(*) FROM dialogs WHERE message_to NOT IN (SELECT id FROM chat_users)
UNION ALL SELECT 'norm receiver info', count(*) FROM dialogs WHERE message_to IN (SELECT id FROM chat_users)
