-- Messages sent since 2019-03-01 00:00:00 by sender gender and age.
SELECT m.gender, m.age, count(d.message_id) AS sent
FROM members m JOIN dialogs d ON m.id = d.message_from
WHERE d.message_ts >= TIMESTAMP '2019-03-01 00:00:00'
GROUP BY m.gender, m.age
