SELECT 'clean_money' AS parent_table, 'bridge_actors' AS bridge_table, count(*) FILTER (WHERE imdb_title_id IS NULL) AS null_key_rows, count(*) FILTER (WHERE imdb_title_id IS NULL OR imdb_title_id NOT IN (SELECT imdb_title_id FROM clean_money WHERE imdb_title_id IS NOT NULL)) AS orphan_rows FROM bridge_actors
UNION ALL
SELECT 'clean_money' AS parent_table, 'bridge_directors' AS bridge_table, count(*) FILTER (WHERE imdb_title_id IS NULL) AS null_key_rows, count(*) FILTER (WHERE imdb_title_id IS NULL OR imdb_title_id NOT IN (SELECT imdb_title_id FROM clean_money WHERE imdb_title_id IS NOT NULL)) AS orphan_rows FROM bridge_directors
UNION ALL
SELECT 'clean_money' AS parent_table, 'bridge_writers' AS bridge_table, count(*) FILTER (WHERE imdb_title_id IS NULL) AS null_key_rows, count(*) FILTER (WHERE imdb_title_id IS NULL OR imdb_title_id NOT IN (SELECT imdb_title_id FROM clean_money WHERE imdb_title_id IS NOT NULL)) AS orphan_rows FROM bridge_writers
UNION ALL
SELECT 'clean_countries' AS parent_table, 'bridge_actors' AS bridge_table, count(*) FILTER (WHERE imdb_title_id IS NULL) AS null_key_rows, count(*) FILTER (WHERE imdb_title_id IS NULL OR imdb_title_id NOT IN (SELECT imdb_title_id FROM clean_countries WHERE imdb_title_id IS NOT NULL)) AS orphan_rows FROM bridge_actors
UNION ALL
SELECT 'clean_countries' AS parent_table, 'bridge_directors' AS bridge_table, count(*) FILTER (WHERE imdb_title_id IS NULL) AS null_key_rows, count(*) FILTER (WHERE imdb_title_id IS NULL OR imdb_title_id NOT IN (SELECT imdb_title_id FROM clean_countries WHERE imdb_title_id IS NOT NULL)) AS orphan_rows FROM bridge_directors
UNION ALL
SELECT 'clean_countries' AS parent_table, 'bridge_writers' AS bridge_table, count(*) FILTER (WHERE imdb_title_id IS NULL) AS null_key_rows, count(*) FILTER (WHERE imdb_title_id IS NULL OR imdb_title_id NOT IN (SELECT imdb_title_id FROM clean_countries WHERE imdb_title_id IS NOT NULL)) AS orphan_rows FROM bridge_writers
