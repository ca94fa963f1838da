-- genre_performance
SELECT genre, count(*) AS rows, CAST(sum(vues) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes FROM complete GROUP BY genre
