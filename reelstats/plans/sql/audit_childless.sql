SELECT count(*) AS films,
       count(*) FILTER (WHERE imdb_title_id IS NULL OR imdb_title_id NOT IN
           (SELECT imdb_title_id FROM model_actors WHERE imdb_title_id IS NOT NULL)) AS films_without_actor
FROM model_movies
