SELECT imdb_title_id, title, avg_votes FROM clean_money
WHERE avg_votes > (SELECT avg(mean_vote) FROM model_ratings)
ORDER BY title NULLS FIRST, imdb_title_id, avg_votes LIMIT 15
