-- idols_by_country
SELECT country, count(*) AS idols, count(*) / sum(count(*)) OVER () AS share FROM idim GROUP BY country
