-- idols_by_country_and_gender
SELECT country, gender, count(*) AS idols FROM idim GROUP BY country, gender
