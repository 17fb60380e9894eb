SELECT * FROM clean_countries WHERE country IS NOT NULL
