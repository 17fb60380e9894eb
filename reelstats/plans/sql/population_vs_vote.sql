SELECT avg(p.population) AS avg_population, m.year, avg(r.mean_vote) AS avg_vote
FROM clean_countries m
JOIN population_by_name p ON p.country_name = m.country AND p.year = m.year
JOIN model_ratings r ON r.imdb_title_id = m.imdb_title_id
WHERE m.country = 'United States'
GROUP BY m.year ORDER BY m.year
