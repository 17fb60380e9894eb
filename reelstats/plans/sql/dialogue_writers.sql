SELECT * FROM title_principals WHERE category = 'writer' AND job = 'dialogue'
ORDER BY imdb_title_id NULLS FIRST
