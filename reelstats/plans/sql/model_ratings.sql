SELECT * FROM model_ratings
