SELECT m.country, m.year, count(*) AS films, max(p.population) AS population,
       CASE WHEN max(p.population) > 0 THEN count(*) * 1e6 / max(p.population) END AS films_per_million
FROM clean_countries m JOIN population_by_name p ON p.country_name = m.country AND p.year = m.year
GROUP BY m.country, m.year
