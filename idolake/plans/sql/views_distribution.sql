-- views_distribution
SELECT CASE WHEN vues = 0 THEN -1 ELSE length(CAST(vues AS VARCHAR)) - 1 END AS bucket, count(*) AS videos, CAST(sum(vues) AS BIGINT) AS views
FROM vdim WHERE vues IS NOT NULL GROUP BY bucket
