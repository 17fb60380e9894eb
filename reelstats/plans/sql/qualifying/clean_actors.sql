SELECT * FROM actors_clean
