-- Shared modelling and cleaning steps over the raw tables.
model_movies AS (SELECT DISTINCT * FROM movies),
model_ratings AS (SELECT DISTINCT * FROM ratings),
clean_money AS (
    SELECT imdb_title_id, title, original_title, year, genre, duration, country, language,
           director, writer, production_company, actors, description,
           avg_vote AS avg_votes, votes,
           string_split(budget, ' ')[1] AS budget_currency,
           CAST(string_split(budget, ' ')[2] AS BIGINT) AS budget,
           CAST(string_split(usa_gross_income, ' ')[2] AS BIGINT) AS usa_gross_income,
           string_split(worlwide_gross_income, ' ')[1] AS worlwide_gross_income_currency,
           CAST(string_split(worlwide_gross_income, ' ')[2] AS BIGINT) AS worlwide_gross_income,
           metascore, reviews_from_users, reviews_from_critics
    FROM model_movies
    WHERE usa_gross_income IS NOT NULL AND worlwide_gross_income IS NOT NULL
),
country_lists AS (
    SELECT *, list_transform(string_split(country, ', '),
        lambda x: CASE x WHEN 'USA' THEN 'United States' WHEN 'UK' THEN 'United Kingdom' ELSE x END) AS _items
    FROM clean_money
),
clean_countries AS (
    SELECT imdb_title_id, title, original_title, year, genre, duration,
           _items[1] AS country,
           NULLIF(array_to_string(_items[2:], ', '), '') AS other_countries,
           language, director, writer, production_company, actors, description, avg_votes, votes,
           budget_currency, budget, usa_gross_income, worlwide_gross_income_currency,
           worlwide_gross_income, metascore, reviews_from_users, reviews_from_critics
    FROM country_lists
),
known_people AS (
    SELECT * FROM person_names WHERE birth_year IS NOT NULL AND death_year IS NOT NULL
),
role_credits AS (
    SELECT p.name, p.birth_name, p.height, p.bio, p.birth_details,
           CAST(trunc(p.birth_year) AS BIGINT) AS birth_year, p.place_of_birth, p.death_details,
           CAST(trunc(p.death_year) AS BIGINT) AS death_year, p.spouses, p.divorces, p.children,
           p.known_for_titles, t.imdb_title_id, t.category, t.characters,
           p.date_of_death AS reason_of_death
    FROM known_people p JOIN title_principals t ON p.imdb_name_id = t.imdb_name_id
),
actors_clean AS (SELECT * FROM role_credits WHERE category = 'actor'),
directors_clean AS (SELECT * EXCLUDE (characters) FROM role_credits WHERE category = 'director'),
writers_clean AS (SELECT * EXCLUDE (characters) FROM role_credits WHERE category = 'writer'),
model_actors AS (
    SELECT p.*, t.imdb_title_id, t.category, t.characters
    FROM person_names p JOIN title_principals t ON p.imdb_name_id = t.imdb_name_id
    WHERE t.category = 'actor'
),
bridge_actors AS (
    SELECT imdb_title_id, imdb_name_id, characters FROM title_principals WHERE category = 'actor'
),
bridge_directors AS (
    SELECT imdb_title_id, imdb_name_id FROM title_principals WHERE category = 'director'
),
bridge_writers AS (
    SELECT imdb_title_id, imdb_name_id FROM title_principals WHERE category = 'writer'
),
gdp_long AS (
    SELECT country_name AS Country_Name, country_code AS Country_Code,
           indicator_name AS Indicator_Name, indicator_code AS Indicator_Code,
           CAST(substr(_yc, 2) AS BIGINT) AS Year,
           CASE WHEN _cell IS NULL OR trim(_cell) = '' THEN NULL
                ELSE CAST(trim(_cell) AS DOUBLE) END AS GDP
    FROM gdp_wide UNPIVOT INCLUDE NULLS (_cell FOR _yc IN (COLUMNS('^y[0-9]{4}$')))
),
population_long AS (
    SELECT country_name AS Country_Name, country_code AS Country_Code,
           indicator_name AS Indicator_Name, indicator_code AS Indicator_Code,
           CAST(substr(_yc, 2) AS BIGINT) AS Year,
           CASE WHEN _cell IS NULL OR trim(_cell) = '' THEN NULL
                ELSE CAST(trim(_cell) AS BIGINT) END AS Population
    FROM population_wide UNPIVOT INCLUDE NULLS (_cell FOR _yc IN (COLUMNS('^y[0-9]{4}$')))
),
model_countries AS (
    SELECT country_name, country_code,
           CAST(row_number() OVER (ORDER BY country_name NULLS FIRST, country_code NULLS FIRST) AS BIGINT)
               AS country_id
    FROM (SELECT DISTINCT Country_Name AS country_name, Country_Code AS country_code FROM gdp_long)
),
gdp_facts AS (
    SELECT c.country_id, g.Indicator_Name AS indicator_name, g.Year AS year, g.GDP AS gdp
    FROM gdp_long g JOIN model_countries c ON g.Country_Name = c.country_name
),
model_gdp AS (
    SELECT CAST(row_number() OVER (ORDER BY country_id NULLS FIRST, indicator_name NULLS FIRST,
               year NULLS FIRST, gdp NULLS FIRST) AS BIGINT) AS gdp_id, *
    FROM gdp_facts
),
population_facts AS (
    SELECT c.country_id, p.Indicator_Name AS indicator_name, p.Year AS year, p.Population AS population
    FROM population_long p JOIN model_countries c ON p.Country_Name = c.country_name
),
model_population AS (
    SELECT CAST(row_number() OVER (ORDER BY country_id NULLS FIRST, indicator_name NULLS FIRST,
               year NULLS FIRST, population NULLS FIRST) AS BIGINT) AS pop_id, *
    FROM population_facts
),
gdp_by_name AS (
    SELECT c.country_name, g.year, g.gdp
    FROM model_gdp g JOIN model_countries c ON g.country_id = c.country_id
),
population_by_name AS (
    SELECT c.country_name, p.year, p.population
    FROM model_population p JOIN model_countries c ON p.country_id = c.country_id
),
dollar_films AS (
    SELECT imdb_title_id, budget, worlwide_gross_income - budget AS profit
    FROM clean_money
    WHERE budget_currency = '$' AND worlwide_gross_income_currency = '$'
),
profit_rows AS (
    SELECT d.imdb_title_id, d.budget, d.profit, r.mean_vote
    FROM dollar_films d JOIN model_ratings r ON d.imdb_title_id = r.imdb_title_id
    WHERE d.budget IS NOT NULL AND r.mean_vote IS NOT NULL
),
latest_films AS (
    SELECT m.imdb_title_id, m.title, m.year, m.genre, r.mean_vote
    FROM (SELECT * FROM movies QUALIFY row_number() OVER (PARTITION BY imdb_title_id ORDER BY votes DESC NULLS LAST,
              title DESC, original_title DESC NULLS LAST, year DESC NULLS LAST, date_published DESC NULLS LAST,
              genre DESC NULLS LAST) = 1) m
    LEFT JOIN (SELECT * FROM ratings QUALIFY row_number() OVER (PARTITION BY imdb_title_id
              ORDER BY total_votes DESC, weighted_average_vote DESC, mean_vote DESC) = 1) r USING (imdb_title_id)
),
lost_spellings AS (
    SELECT spelling, count(DISTINCT imdb_title_id) AS films
    FROM (SELECT imdb_title_id, CASE part WHEN 'usa' THEN 'united states' WHEN 'uk' THEN 'united kingdom' ELSE part END AS spelling
          FROM (SELECT imdb_title_id, lower(trim(unnest(string_split(country, ',')))) AS part FROM movies))
    WHERE spelling <> '' AND spelling NOT IN (SELECT lower(country_name) FROM gdp_wide)
    GROUP BY spelling
),
written_names AS (
    SELECT DISTINCT imdb_title_id, role, name
    FROM (SELECT imdb_title_id, 'director' AS role, trim(unnest(string_split(director, ','))) AS name FROM movies
          UNION ALL SELECT imdb_title_id, 'writer', trim(unnest(string_split(writer, ','))) FROM movies)
    WHERE name <> ''
),
name_evidence AS (
    SELECT n.*, candidate AS id,
           2 * max(CAST(list_contains(list_transform(string_split(coalesce(known_for_titles, ''), ','), lambda x: trim(x)), n.imdb_title_id) AS INT))
           + max(CAST(list_contains(list_transform(string_split(coalesce(primary_profession, ''), ','), lambda x: trim(x)), n.role) AS INT)) AS evidence,
           EXISTS (FROM title_principals t WHERE t.imdb_title_id = n.imdb_title_id AND t.category = n.role
                   AND t.imdb_name_id = candidate) AS is_credited
    FROM written_names n
    JOIN (SELECT DISTINCT trim(name) AS named, imdb_name_id AS candidate FROM person_names) c ON c.named = n.name
    JOIN person_names p ON p.imdb_name_id = c.candidate
    GROUP BY ALL
),
