-- view_trend_regression
SELECT genre, count(*) AS rows,
  CASE WHEN min(year) < max(year) THEN regr_slope(log10(vues), year) END AS slope,
  CASE WHEN min(year) < max(year) THEN regr_intercept(log10(vues), year) END AS intercept
FROM complete_years WHERE vues > 0 AND year IS NOT NULL GROUP BY genre
