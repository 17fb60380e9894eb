SELECT genre, avg(usa_gross_income) AS avg_gross_income, avg(budget) AS avg_budget
FROM clean_money GROUP BY genre HAVING avg(usa_gross_income) > 60000
