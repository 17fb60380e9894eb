SELECT * FROM bridge_writers
