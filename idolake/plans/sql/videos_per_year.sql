-- videos_per_year
SELECT year, count(*) AS videos FROM years GROUP BY year
