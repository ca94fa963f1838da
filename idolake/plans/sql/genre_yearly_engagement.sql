-- genre_yearly_engagement
SELECT genre, year, count(*) AS rows, CAST(sum(vues) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes, avg(ratio_engagement) AS mean_ratio
FROM complete_years GROUP BY genre, year
