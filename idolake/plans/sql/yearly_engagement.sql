-- yearly_engagement
SELECT year, count(*) AS videos, CAST(sum(vues) AS BIGINT) AS total_views, avg(ratio_engagement) AS mean_ratio,
  CAST(sum(CASE WHEN vues > 0 AND likes IS NOT NULL THEN likes END) AS DOUBLE) / sum(CASE WHEN vues > 0 AND likes IS NOT NULL THEN vues END) AS pooled_ratio
FROM years GROUP BY year
