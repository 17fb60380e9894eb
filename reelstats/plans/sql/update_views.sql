, genres AS (
    SELECT genre, avg(usa_gross_income) AS gross, avg(budget) AS budget FROM clean_money GROUP BY genre
), names AS (
    SELECT w.name, max(r.us_voters_rating) AS us, max(r.non_us_voters_rating) AS non_us
    FROM model_ratings r JOIN writers_clean w ON r.imdb_title_id = w.imdb_title_id GROUP BY w.name
), mexican AS (
    SELECT CAST(m.year AS VARCHAR) AS year, avg(g.gdp) AS gdp, avg(m.budget) AS budget, avg(m.worlwide_gross_income) AS gross
    FROM clean_countries m JOIN gdp_by_name g ON g.country_name = m.country AND g.year = m.year
    WHERE m.country = 'Mexico' AND m.budget IS NOT NULL GROUP BY m.year
), voted AS (
    SELECT CAST(m.year AS VARCHAR) AS year, avg(p.population) AS population, avg(r.mean_vote) AS vote
    FROM clean_countries m JOIN population_by_name p ON p.country_name = m.country AND p.year = m.year
    JOIN model_ratings r ON r.imdb_title_id = m.imdb_title_id
    WHERE m.country = 'United States' GROUP BY m.year
), american AS (
    SELECT CAST(m.year AS VARCHAR) AS year, avg(m.duration) AS duration, avg(g.gdp) AS gdp
    FROM clean_countries m JOIN gdp_by_name g ON g.country_name = m.country AND g.year = m.year
    WHERE m.country = 'United States' GROUP BY m.year
)
SELECT 'v_avg_income_versus_budget' AS view_name, genre AS group_value, 'avg_gross_income' AS measure, CAST(gross AS DOUBLE) AS value
FROM genres WHERE gross > 60000
UNION ALL SELECT 'v_avg_income_versus_budget', genre, 'avg_budget', budget FROM genres WHERE gross > 60000
UNION ALL SELECT 'v_avg_gross_income_per_genre_greater_than_avg_budget', genre, 'avg_usa_gross_income', gross
FROM genres WHERE gross > (SELECT avg(budget) FROM clean_money)
UNION ALL SELECT 'v_max_ratings_per_writer', name, 'max_us_rating', us FROM names
UNION ALL SELECT 'v_max_ratings_per_writer', name, 'max_non_us_rating', non_us FROM names
UNION ALL SELECT 'v_avg_gdp_to_budget', year, 'avg_gdp', gdp FROM mexican
UNION ALL SELECT 'v_avg_gdp_to_budget', year, 'avg_budget', budget FROM mexican
UNION ALL SELECT 'v_avg_gdp_to_budget', year, 'avg_worldwide_income', gross FROM mexican
UNION ALL SELECT 'v_avg_population_to_vote', year, 'avg_population', population FROM voted
UNION ALL SELECT 'v_avg_population_to_vote', year, 'avg_vote', vote FROM voted
UNION ALL SELECT 'v_avg_gdp_to_duration', year, 'avg_duration', duration FROM american
UNION ALL SELECT 'v_avg_gdp_to_duration', year, 'avg_gdp', gdp FROM american
