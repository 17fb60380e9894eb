SELECT * FROM model_movies
