SELECT genre, avg(usa_gross_income) AS avg_usa_gross_income, avg(budget) AS avg_budget
FROM clean_money GROUP BY genre
HAVING avg(usa_gross_income) < (SELECT avg(budget) FROM clean_money)
ORDER BY genre NULLS FIRST LIMIT 12
