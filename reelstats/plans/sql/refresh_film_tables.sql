SELECT 'modeled.movies' AS table_name, count(*) AS row_count FROM model_movies
UNION ALL SELECT 'modeled.ratings', count(*) FROM model_ratings
UNION ALL SELECT 'modeled.actors', count(*) FROM model_actors
UNION ALL SELECT 'modeled.directors', count(*) FROM person_names p JOIN title_principals t
    ON p.imdb_name_id = t.imdb_name_id WHERE t.category = 'director'
UNION ALL SELECT 'modeled.writers', count(*) FROM person_names p JOIN title_principals t
    ON p.imdb_name_id = t.imdb_name_id WHERE t.category = 'writer'
UNION ALL SELECT 'modeled.actor_movie', count(*) FROM bridge_actors
UNION ALL SELECT 'modeled.writer_movie', count(*) FROM bridge_writers
UNION ALL SELECT 'modeled.director_movie', count(*) FROM bridge_directors
UNION ALL SELECT 'modeled.movies_clean', count(*) FROM clean_money
UNION ALL SELECT 'modeled.movies_geo', count(*) FROM clean_countries
UNION ALL SELECT 'modeled.actors_clean', count(*) FROM actors_clean
UNION ALL SELECT 'modeled.directors_clean', count(*) FROM directors_clean
UNION ALL SELECT 'modeled.writers_clean', count(*) FROM writers_clean
