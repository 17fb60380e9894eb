SELECT * FROM bridge_directors
