SELECT * FROM bridge_actors
