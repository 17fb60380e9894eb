SELECT table_name, key_column, row_count, distinct_keys, row_count = distinct_keys AS passed
FROM (
    SELECT 'movies' AS table_name, 'imdb_title_id' AS key_column, count(*) AS row_count,
           count(DISTINCT imdb_title_id) AS distinct_keys FROM movies
    UNION ALL SELECT 'ratings', 'imdb_title_id', count(*), count(DISTINCT imdb_title_id) FROM ratings
    UNION ALL SELECT 'person_names', 'imdb_name_id', count(*), count(DISTINCT imdb_name_id) FROM person_names
    UNION ALL SELECT 'model_movies', 'imdb_title_id', count(*), count(DISTINCT imdb_title_id) FROM model_movies
    UNION ALL SELECT 'model_ratings', 'imdb_title_id', count(*), count(DISTINCT imdb_title_id) FROM model_ratings
    UNION ALL SELECT 'clean_money', 'imdb_title_id', count(*), count(DISTINCT imdb_title_id) FROM clean_money
    UNION ALL SELECT 'clean_countries', 'imdb_title_id', count(*), count(DISTINCT imdb_title_id) FROM clean_countries
    UNION ALL SELECT 'model_actors', 'actor_name_id', count(*), count(*) FROM model_actors
    UNION ALL SELECT 'clean_actors', 'actor_name_id', count(*), count(*) FROM actors_clean
    UNION ALL SELECT 'model_directors', 'director_name_id', count(*), count(*)
        FROM person_names p JOIN title_principals t ON p.imdb_name_id = t.imdb_name_id WHERE t.category = 'director'
    UNION ALL SELECT 'clean_directors', 'director_name_id', count(*), count(*) FROM directors_clean
    UNION ALL SELECT 'model_writers', 'writer_name_id', count(*), count(*)
        FROM person_names p JOIN title_principals t ON p.imdb_name_id = t.imdb_name_id WHERE t.category = 'writer'
    UNION ALL SELECT 'clean_writers', 'writer_name_id', count(*), count(*) FROM writers_clean
    UNION ALL SELECT 'model_countries', 'country_id', count(*), count(DISTINCT country_id) FROM model_countries
    UNION ALL SELECT 'model_gdp', 'gdp_id', count(*), count(DISTINCT gdp_id) FROM model_gdp
    UNION ALL SELECT 'model_population', 'pop_id', count(*), count(DISTINCT pop_id) FROM model_population
)
