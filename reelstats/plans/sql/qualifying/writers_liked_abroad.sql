SELECT w.imdb_title_id, w.name, w.birth_name, w.height, w.bio, w.birth_details, w.birth_year, w.date_of_birth, w.place_of_birth, w.death_details, w.death_year, w.spouses, w.divorces, w.spouses_with_children, w.children, w.known_for_titles, w.category, w.characters, w.reason_of_death, r.* EXCLUDE (imdb_title_id) FROM (SELECT p.name, p.birth_name, p.height, p.bio, p.birth_details, p.birth_year, p.date_of_birth, p.place_of_birth, p.death_details, p.death_year, p.spouses, p.divorces, p.spouses_with_children, p.children, p.known_for_titles, t.imdb_title_id, t.category, t.characters, p.date_of_death AS reason_of_death FROM person_names p JOIN title_principals t ON p.imdb_name_id = t.imdb_name_id WHERE t.category = 'writer') w JOIN model_ratings r ON w.imdb_title_id = r.imdb_title_id WHERE r.non_us_voters_rating > 5
