SELECT m.country, m.year, count(*) AS films, CAST(sum(m.budget) AS BIGINT) AS total_budget,
       max(g.gdp) AS gdp,
       CASE WHEN max(g.gdp) > 0 THEN sum(m.budget) / max(g.gdp) END AS budget_share_of_gdp
FROM clean_countries m JOIN gdp_by_name g ON g.country_name = m.country AND g.year = m.year
WHERE m.budget IS NOT NULL AND m.budget_currency = '$'
GROUP BY m.country, m.year
