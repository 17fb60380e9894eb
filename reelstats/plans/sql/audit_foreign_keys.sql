SELECT 'ratings' AS child_table, 'movies' AS parent_table, 'imdb_title_id' AS key_column, count(*) AS child_rows, count(*) FILTER (WHERE c.imdb_title_id IS NULL OR c.imdb_title_id NOT IN (SELECT imdb_title_id FROM movies WHERE imdb_title_id IS NOT NULL)) AS orphan_rows FROM ratings c
UNION ALL
SELECT 'title_principals' AS child_table, 'movies' AS parent_table, 'imdb_title_id' AS key_column, count(*) AS child_rows, count(*) FILTER (WHERE c.imdb_title_id IS NULL OR c.imdb_title_id NOT IN (SELECT imdb_title_id FROM movies WHERE imdb_title_id IS NOT NULL)) AS orphan_rows FROM title_principals c
UNION ALL
SELECT 'title_principals' AS child_table, 'person_names' AS parent_table, 'imdb_name_id' AS key_column, count(*) AS child_rows, count(*) FILTER (WHERE c.imdb_name_id IS NULL OR c.imdb_name_id NOT IN (SELECT imdb_name_id FROM person_names WHERE imdb_name_id IS NOT NULL)) AS orphan_rows FROM title_principals c
UNION ALL
SELECT 'clean_actors' AS child_table, 'bridge_actors' AS parent_table, 'imdb_title_id' AS key_column, count(*) AS child_rows, count(*) FILTER (WHERE c.imdb_title_id IS NULL OR c.imdb_title_id NOT IN (SELECT imdb_title_id FROM bridge_actors WHERE imdb_title_id IS NOT NULL)) AS orphan_rows FROM actors_clean c
UNION ALL
SELECT 'clean_directors' AS child_table, 'bridge_directors' AS parent_table, 'imdb_title_id' AS key_column, count(*) AS child_rows, count(*) FILTER (WHERE c.imdb_title_id IS NULL OR c.imdb_title_id NOT IN (SELECT imdb_title_id FROM bridge_directors WHERE imdb_title_id IS NOT NULL)) AS orphan_rows FROM directors_clean c
UNION ALL
SELECT 'clean_writers' AS child_table, 'bridge_writers' AS parent_table, 'imdb_title_id' AS key_column, count(*) AS child_rows, count(*) FILTER (WHERE c.imdb_title_id IS NULL OR c.imdb_title_id NOT IN (SELECT imdb_title_id FROM bridge_writers WHERE imdb_title_id IS NOT NULL)) AS orphan_rows FROM writers_clean c
UNION ALL
SELECT 'model_gdp' AS child_table, 'model_countries' AS parent_table, 'country_id' AS key_column, count(*) AS child_rows, count(*) FILTER (WHERE c.country_id IS NULL OR c.country_id NOT IN (SELECT country_id FROM model_countries WHERE country_id IS NOT NULL)) AS orphan_rows FROM model_gdp c
UNION ALL
SELECT 'model_population' AS child_table, 'model_countries' AS parent_table, 'country_id' AS key_column, count(*) AS child_rows, count(*) FILTER (WHERE c.country_id IS NULL OR c.country_id NOT IN (SELECT country_id FROM model_countries WHERE country_id IS NOT NULL)) AS orphan_rows FROM model_population c
