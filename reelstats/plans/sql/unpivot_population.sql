SELECT * FROM population_long
