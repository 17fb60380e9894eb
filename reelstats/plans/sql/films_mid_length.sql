SELECT * FROM movies WHERE duration > 70 AND duration < 120
ORDER BY date_published NULLS FIRST
