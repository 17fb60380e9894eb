SELECT w.name, max(r.us_voters_rating) AS max_us_rating, max(r.non_us_voters_rating) AS max_non_us_rating FROM model_ratings r JOIN writers_clean w ON r.imdb_title_id = w.imdb_title_id GROUP BY w.name
