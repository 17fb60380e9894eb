SELECT m.genre, max(m.duration) AS max_duration
FROM clean_money m JOIN actors_clean a ON m.imdb_title_id = a.imdb_title_id
GROUP BY m.genre HAVING max(m.duration) > 80
ORDER BY m.genre NULLS FIRST LIMIT 12
