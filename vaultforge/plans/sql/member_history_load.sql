-- First versions from the snapshot, second ones from delta rows that are new or differ.
WITH delta AS (SELECT DISTINCT id, age, gender, email FROM members_inc),
single AS (SELECT * FROM delta WHERE id IN (SELECT id FROM delta GROUP BY id HAVING count(*) = 1)),
second AS (SELECT * FROM single EXCEPT SELECT id, age, gender, email FROM members)
SELECT id, 1 AS load_no, age, gender, email, id NOT IN (SELECT id FROM second) AS is_current FROM members
UNION ALL
SELECT id, 2, age, gender, email, true FROM second
