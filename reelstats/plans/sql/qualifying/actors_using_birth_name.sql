SELECT m.imdb_title_id, m.title, m.original_title, m.year, m.date_published, m.genre, m.duration, m.country, m.language, m.director, m.writer, m.description, m.avg_vote, m.votes, m.budget, m.usa_gross_income, m.worlwide_gross_income, m.metascore, m.reviews_from_users, m.reviews_from_critics, r.name, r.birth_name, r.height, r.bio, r.birth_details, r.birth_year, r.date_of_birth, r.place_of_birth, r.death_details, r.death_year, r.spouses, r.divorces, r.spouses_with_children, r.children, r.known_for_titles, r.category, r.characters, r.reason_of_death FROM model_movies m JOIN (SELECT p.name, p.birth_name, p.height, p.bio, p.birth_details, p.birth_year, p.date_of_birth, p.place_of_birth, p.death_details, p.death_year, p.spouses, p.divorces, p.spouses_with_children, p.children, p.known_for_titles, t.imdb_title_id, t.category, t.characters, p.date_of_death AS reason_of_death FROM person_names p JOIN title_principals t ON p.imdb_name_id = t.imdb_name_id WHERE t.category = 'actor') r ON m.imdb_title_id = r.imdb_title_id WHERE r.birth_name = r.name
