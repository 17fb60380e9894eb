SELECT m.country, m.year, count(*) AS films,
       count(*) FILTER (WHERE m.budget > m.worlwide_gross_income) AS flops, max(g.gdp) AS gdp
FROM clean_countries m JOIN gdp_by_name g ON g.country_name = m.country AND g.year = m.year
WHERE m.budget IS NOT NULL AND m.budget_currency = m.worlwide_gross_income_currency
GROUP BY m.country, m.year
