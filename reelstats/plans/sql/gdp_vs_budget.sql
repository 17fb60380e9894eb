SELECT avg(g.gdp) AS avg_gdp, avg(m.budget) AS avg_budget,
       avg(m.worlwide_gross_income) AS avg_worldwide_income, m.year
FROM clean_countries m JOIN gdp_by_name g ON g.country_name = m.country AND g.year = m.year
WHERE m.country = 'Mexico' AND m.budget IS NOT NULL
GROUP BY m.year ORDER BY m.year
