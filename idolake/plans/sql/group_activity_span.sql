-- group_activity_span
SELECT genre, id_group, count(*) AS videos, min(y.year) AS first_year, max(y.year) AS last_year, max(y.year) - min(y.year) AS span_years
FROM matches m JOIN years y USING (id_video) GROUP BY genre, id_group
