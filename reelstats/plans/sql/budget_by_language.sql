SELECT language, avg(budget) AS avg_budget
FROM clean_money WHERE language != 'None'
GROUP BY language HAVING avg(budget) > 1000000
ORDER BY language NULLS FIRST LIMIT 12
