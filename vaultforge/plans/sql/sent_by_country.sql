-- Distinct messages and senders per sender country.
WITH c AS (SELECT DISTINCT id, country FROM chat_users WHERE id IS NOT NULL)
SELECT c.country, count(DISTINCT d.message_id) AS messages, count(DISTINCT d.message_from) AS senders
FROM dialogs d JOIN c ON c.id = d.message_from
WHERE d.message_id IS NOT NULL
GROUP BY c.country
