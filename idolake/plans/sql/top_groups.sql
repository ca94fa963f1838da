-- top_groups
SELECT row_number() OVER (ORDER BY total_views DESC, genre, id_group) AS rank, genre, id_group, nom_du_groupe, total_views
FROM (SELECT genre, id_group, nom_du_groupe, CAST(sum(vues) AS BIGINT) AS total_views FROM complete GROUP BY ALL)
ORDER BY total_views DESC, genre, id_group LIMIT 10
