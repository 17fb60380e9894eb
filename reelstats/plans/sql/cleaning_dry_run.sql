SELECT 'clean_money' AS job, count(*) AS rows_read,
       count(*) FILTER (usa_gross_income IS NULL OR worlwide_gross_income IS NULL) AS skipped, 0 AS rejected,
       count(*) FILTER (usa_gross_income IS NOT NULL AND worlwide_gross_income IS NOT NULL) AS cleaned
FROM model_movies
UNION ALL
SELECT 'clean_' || category || 's', count(*), count(*) FILTER (birth_year IS NULL OR death_year IS NULL), 0,
       count(*) FILTER (birth_year IS NOT NULL AND death_year IS NOT NULL)
FROM person_names JOIN title_principals USING (imdb_name_id)
WHERE category IN ('actor', 'director', 'writer')
GROUP BY category
