SELECT m.year, avg(m.metascore) AS avg_metascore
FROM clean_money m JOIN writers_clean w ON m.imdb_title_id = w.imdb_title_id
WHERE m.metascore IS NOT NULL
GROUP BY m.year ORDER BY m.year NULLS FIRST LIMIT 12
