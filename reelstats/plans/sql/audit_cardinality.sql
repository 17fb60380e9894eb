SELECT 'title_principals' AS table_name, 'imdb_title_id' AS column_name,
       count(*) AS row_count, count(DISTINCT imdb_title_id) AS distinct_values FROM title_principals
UNION ALL SELECT 'title_principals', 'imdb_name_id', count(*), count(DISTINCT imdb_name_id) FROM title_principals
UNION ALL SELECT 'bridge_actors', 'imdb_name_id', count(*), count(DISTINCT imdb_name_id) FROM bridge_actors
