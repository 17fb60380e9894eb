SELECT DISTINCT m.year, m.reviews_from_critics
FROM clean_money m JOIN writers_clean w ON m.imdb_title_id = w.imdb_title_id
WHERE m.reviews_from_critics > (SELECT avg(reviews_from_users) FROM clean_money)
ORDER BY m.year NULLS FIRST, m.reviews_from_critics NULLS FIRST LIMIT 12
