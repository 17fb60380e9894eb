SELECT avg(m.duration) AS avg_duration, m.year, avg(g.gdp) AS avg_gdp
FROM clean_countries m JOIN gdp_by_name g ON g.country_name = m.country AND g.year = m.year
WHERE m.country = 'United States'
GROUP BY m.year ORDER BY m.year
