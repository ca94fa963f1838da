-- unmatched_artists
SELECT artist, count(*) AS videos, CAST(sum(vues) AS BIGINT) AS views FROM vdim
WHERE artist IS NOT NULL AND artist NOT IN (SELECT nom_du_groupe FROM gdim WHERE nom_du_groupe IS NOT NULL) GROUP BY artist
