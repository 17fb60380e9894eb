SELECT p.name, p.birth_name, p.height, p.bio, p.birth_details, p.birth_year, p.date_of_birth, p.place_of_birth, p.death_details, p.death_year, p.spouses, p.divorces, p.spouses_with_children, p.children, p.known_for_titles, t.imdb_title_id, t.category, t.characters, p.date_of_death AS reason_of_death FROM person_names p JOIN title_principals t ON p.imdb_name_id = t.imdb_name_id WHERE t.category = 'actor'
