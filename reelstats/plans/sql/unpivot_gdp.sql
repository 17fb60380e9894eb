SELECT * FROM gdp_long
