SELECT m.country, count(*) AS films,
       m.country IN (SELECT country_name FROM model_countries WHERE country_name IS NOT NULL) AS matched
FROM clean_countries m WHERE m.country IS NOT NULL GROUP BY m.country
