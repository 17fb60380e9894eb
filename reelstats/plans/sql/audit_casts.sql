SELECT 'person_names' AS table_name, 'date_of_birth' AS column_name, 'date' AS target_type, count(date_of_birth) AS non_null, count(*) FILTER (WHERE date_of_birth IS NOT NULL AND (NOT regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(date_of_birth, '%Y-%m-%d') IS NULL)) AS failed FROM person_names
UNION ALL
SELECT 'person_names', 'date_of_death', 'date', count(date_of_death), count(*) FILTER (WHERE date_of_death IS NOT NULL AND (NOT regexp_full_match(date_of_death, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(date_of_death, '%Y-%m-%d') IS NULL)) FROM person_names
UNION ALL
SELECT 'model_movies', 'date_published', 'date', count(date_published), count(*) FILTER (WHERE date_published IS NOT NULL AND (NOT regexp_full_match(date_published, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(date_published, '%Y-%m-%d') IS NULL)) FROM model_movies
UNION ALL
SELECT 'model_movies', 'budget', 'bigint', count(budget), count(*) FILTER (WHERE budget IS NOT NULL AND (NOT regexp_full_match(budget, '-?[0-9]+') OR try_cast(budget AS BIGINT) IS NULL)) FROM model_movies
UNION ALL
SELECT 'model_movies', 'usa_gross_income', 'bigint', count(usa_gross_income), count(*) FILTER (WHERE usa_gross_income IS NOT NULL AND (NOT regexp_full_match(usa_gross_income, '-?[0-9]+') OR try_cast(usa_gross_income AS BIGINT) IS NULL)) FROM model_movies
UNION ALL
SELECT 'model_movies', 'worlwide_gross_income', 'bigint', count(worlwide_gross_income), count(*) FILTER (WHERE worlwide_gross_income IS NOT NULL AND (NOT regexp_full_match(worlwide_gross_income, '-?[0-9]+') OR try_cast(worlwide_gross_income AS BIGINT) IS NULL)) FROM model_movies
UNION ALL
SELECT 'model_actors', 'birth_year', 'bigint', count(birth_year), 0 FROM model_actors
UNION ALL
SELECT 'model_actors', 'death_year', 'bigint', count(death_year), 0 FROM model_actors
