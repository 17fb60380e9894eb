SELECT * FROM clean_money
