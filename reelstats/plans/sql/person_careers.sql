SELECT p.imdb_name_id, p.name, coalesce(f.films, 0) AS films, f.first_year, f.last_year, f.avg_mean_vote,
       coalesce(r.roles, []) AS roles, coalesce(k.known_for, []) AS known_for
FROM (SELECT imdb_name_id, max(name) AS name FROM person_names GROUP BY ALL) p
LEFT JOIN (
    SELECT imdb_name_id, count(*) AS films, min(year) AS first_year, max(year) AS last_year, avg(mean_vote) AS avg_mean_vote
    FROM (SELECT DISTINCT imdb_name_id, imdb_title_id FROM title_principals) JOIN latest_films USING (imdb_title_id)
    GROUP BY ALL
) f ON p.imdb_name_id = f.imdb_name_id
LEFT JOIN (
    SELECT imdb_name_id, list({'category': category, 'films': films} ORDER BY category) AS roles
    FROM (SELECT imdb_name_id, category, count(DISTINCT imdb_title_id) AS films
          FROM title_principals JOIN latest_films USING (imdb_title_id) GROUP BY ALL)
    GROUP BY imdb_name_id
) r ON p.imdb_name_id = r.imdb_name_id
LEFT JOIN (
    SELECT imdb_name_id, list({'imdb_title_id': id, 'title': title} ORDER BY id) AS known_for
    FROM (SELECT DISTINCT imdb_name_id, trim(unnest(string_split(known_for_titles, ','))) AS id FROM person_names)
    LEFT JOIN latest_films ON id = imdb_title_id
    WHERE id <> ''
    GROUP BY imdb_name_id
) k ON p.imdb_name_id = k.imdb_name_id
