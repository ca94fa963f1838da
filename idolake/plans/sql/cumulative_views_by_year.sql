-- cumulative_views_by_year
SELECT genre, year, views, CAST(sum(views) OVER (PARTITION BY genre ORDER BY year) AS BIGINT) AS cumulative_views
FROM (SELECT genre, year, CAST(sum(vues) AS BIGINT) AS views FROM complete_years WHERE year IS NOT NULL GROUP BY genre, year)
