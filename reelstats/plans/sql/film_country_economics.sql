SELECT DISTINCT f.imdb_title_id, f.year, n.country_name, g.Country_Code AS country_code, g.GDP AS gdp, p.Population AS population
FROM (
    SELECT imdb_title_id, year, lower(trim(unnest(string_split(country, ',')))) AS part
    FROM movies WHERE year BETWEEN 1960 AND 2018
) f
JOIN (SELECT lower(country_name) AS part, min(country_name) AS country_name FROM gdp_wide GROUP BY 1) n
    ON n.part = CASE f.part
        WHEN 'usa' THEN 'united states' WHEN 'uk' THEN 'united kingdom' WHEN 'south korea' THEN 'korea, rep.'
        WHEN 'russia' THEN 'russian federation' WHEN 'turkey' THEN 'turkiye' WHEN 'hong kong' THEN 'hong kong sar, china'
        WHEN 'iran' THEN 'iran, islamic rep.' WHEN 'egypt' THEN 'egypt, arab rep.' WHEN 'czech republic' THEN 'czechia'
        ELSE f.part END
JOIN gdp_long g ON g.Country_Name = n.country_name AND g.Year = f.year
LEFT JOIN population_long p ON p.Country_Name = n.country_name AND p.Year = f.year
