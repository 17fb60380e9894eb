SELECT * FROM clean_countries
