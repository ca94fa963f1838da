-- top_groups_per_year
SELECT year, rank, genre, id_group, nom_du_groupe, views FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY views DESC, genre, id_group) AS rank FROM (
    SELECT year, genre, id_group, nom_du_groupe, CAST(sum(vues) AS BIGINT) AS views FROM complete_years WHERE year IS NOT NULL GROUP BY ALL))
WHERE rank <= 3
