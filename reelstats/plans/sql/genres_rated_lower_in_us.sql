SELECT m.genre, avg(m.duration) AS avg_duration,
       avg(r.non_us_voters_rating) AS non_us_rating_avg, avg(r.us_voters_rating) AS us_rating_avg
FROM clean_money m JOIN model_ratings r ON m.imdb_title_id = r.imdb_title_id
GROUP BY m.genre HAVING avg(r.us_voters_rating) < avg(r.non_us_voters_rating)
ORDER BY m.genre NULLS FIRST LIMIT 15
