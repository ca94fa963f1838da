-- company_performance
SELECT g.company, count(*) AS groups, CAST(coalesce(sum(c.rows), 0) AS BIGINT) AS rows, CAST(coalesce(sum(c.views), 0) AS BIGINT) AS views
FROM gdim g LEFT JOIN (SELECT genre, id_group, count(*) AS rows, sum(vues) AS views FROM complete GROUP BY genre, id_group) c USING (genre, id_group)
GROUP BY g.company
