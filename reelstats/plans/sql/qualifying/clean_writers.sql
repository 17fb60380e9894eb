SELECT * FROM writers_clean
