SELECT * FROM person_names WHERE divorces > 0 AND divorces < 4
ORDER BY name NULLS FIRST
