-- group_view_share
SELECT genre, id_group, nom_du_groupe, views, CAST(views AS DOUBLE) / sum(views) OVER (PARTITION BY genre) AS share
FROM (SELECT genre, id_group, nom_du_groupe, CAST(sum(vues) AS BIGINT) AS views FROM complete GROUP BY ALL)
