SELECT 'movies' AS table_name, count(*) AS row_count FROM movies
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'person_names', count(*) FROM person_names
UNION ALL SELECT 'title_principals', count(*) FROM title_principals
UNION ALL SELECT 'gdp_wide', count(*) FROM gdp_wide
UNION ALL SELECT 'population_wide', count(*) FROM population_wide
