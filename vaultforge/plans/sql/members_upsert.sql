-- Members after merging the delta with the plain <> change test.
WITH d AS (SELECT DISTINCT id, age, gender, email FROM members_inc),
j AS (
    SELECT coalesce(m.id, d.id) AS id, m.id AS mid, d.id AS did,
           m.age AS mage, m.gender AS mgender, m.email AS memail,
           d.age AS dage, d.gender AS dgender, d.email AS demail
    FROM members m FULL OUTER JOIN d ON m.id = d.id
),
k AS (
    SELECT *, (mid IS NULL) OR (did IS NOT NULL AND (coalesce(mage <> dage, FALSE) OR coalesce(mgender <> dgender, FALSE) OR coalesce(memail <> demail, FALSE))) AS take
    FROM j
)
SELECT id,
       CASE WHEN take THEN dage ELSE mage END AS age,
       CASE WHEN take THEN dgender ELSE mgender END AS gender,
       CASE WHEN take THEN demail ELSE memail END AS email
FROM k
