SELECT * FROM directors_clean
