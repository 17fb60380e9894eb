SELECT 'indicators.gdp_long' AS table_name, count(*) AS row_count FROM gdp_long
UNION ALL SELECT 'indicators.population_long', count(*) FROM population_long
UNION ALL SELECT 'indicators.countries', count(*) FROM model_countries
UNION ALL SELECT 'indicators.gdp', count(*) FROM model_gdp
UNION ALL SELECT 'indicators.population', count(*) FROM model_population
