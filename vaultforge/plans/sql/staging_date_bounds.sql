-- Future and before-launch times per staging dataset.
SELECT 'users' AS dataset, max(registration_dt) < TIMESTAMP '2022-03-01 00:00:00' AS no_future_dates,
       min(registration_dt) >= TIMESTAMP '2020-09-03 00:00:00' AS no_false_start_dates FROM chat_users
UNION ALL SELECT 'groups', max(registration_dt) < TIMESTAMP '2022-03-01 00:00:00', min(registration_dt) >= TIMESTAMP '2020-09-03 00:00:00' FROM chat_groups
UNION ALL SELECT 'dialogs', max(message_ts) < TIMESTAMP '2022-03-01 00:00:00', min(message_ts) >= TIMESTAMP '2020-09-03 00:00:00' FROM dialogs
