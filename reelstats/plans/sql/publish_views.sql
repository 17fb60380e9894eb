SELECT 'v_avg_income_versus_budget' AS view_name, (SELECT count(*) FROM (SELECT genre, avg(usa_gross_income) AS avg_gross_income, avg(budget) AS avg_budget FROM clean_money GROUP BY genre HAVING avg(usa_gross_income) > 60000)) AS row_count
UNION ALL
SELECT 'v_max_ratings_per_writer' AS view_name, (SELECT count(*) FROM (SELECT w.name, max(r.us_voters_rating) AS max_us_rating,        max(r.non_us_voters_rating) AS max_non_us_rating FROM model_ratings r JOIN writers_clean w ON r.imdb_title_id = w.imdb_title_id GROUP BY w.name)) AS row_count
UNION ALL
SELECT 'v_avg_gross_income_per_genre_greater_than_avg_budget' AS view_name, (SELECT count(*) FROM (SELECT genre, avg(usa_gross_income) AS avg_usa_gross_income FROM clean_money GROUP BY genre HAVING avg(usa_gross_income) > (SELECT avg(budget) FROM clean_money))) AS row_count
UNION ALL
SELECT 'v_avg_gdp_to_budget' AS view_name, (SELECT count(*) FROM (SELECT avg(g.gdp) AS avg_gdp, avg(m.budget) AS avg_budget,        avg(m.worlwide_gross_income) AS avg_worldwide_income, m.year FROM clean_countries m JOIN gdp_by_name g ON g.country_name = m.country AND g.year = m.year WHERE m.country = 'Mexico' AND m.budget IS NOT NULL GROUP BY m.year ORDER BY m.year)) AS row_count
UNION ALL
SELECT 'v_avg_population_to_vote' AS view_name, (SELECT count(*) FROM (SELECT avg(p.population) AS avg_population, m.year, avg(r.mean_vote) AS avg_vote FROM clean_countries m JOIN population_by_name p ON p.country_name = m.country AND p.year = m.year JOIN model_ratings r ON r.imdb_title_id = m.imdb_title_id WHERE m.country = 'United States' GROUP BY m.year ORDER BY m.year)) AS row_count
UNION ALL
SELECT 'v_avg_gdp_to_duration' AS view_name, (SELECT count(*) FROM (SELECT avg(m.duration) AS avg_duration, m.year, avg(g.gdp) AS avg_gdp FROM clean_countries m JOIN gdp_by_name g ON g.country_name = m.country AND g.year = m.year WHERE m.country = 'United States' GROUP BY m.year ORDER BY m.year)) AS row_count
