SELECT m.*, r.total_votes, r.mean_vote, coalesce(c.credits, []) AS credits
FROM (
    SELECT * FROM movies QUALIFY row_number() OVER (PARTITION BY imdb_title_id ORDER BY votes DESC NULLS LAST,
        title DESC NULLS LAST, original_title DESC NULLS LAST, year DESC NULLS LAST, date_published DESC NULLS LAST,
        genre DESC NULLS LAST, duration DESC NULLS LAST, country DESC NULLS LAST, language DESC NULLS LAST,
        director DESC NULLS LAST, writer DESC NULLS LAST, production_company DESC NULLS LAST, actors DESC NULLS LAST,
        description DESC NULLS LAST, avg_vote DESC NULLS LAST, budget DESC NULLS LAST, usa_gross_income DESC NULLS LAST,
        worlwide_gross_income DESC NULLS LAST, metascore DESC NULLS LAST, reviews_from_users DESC NULLS LAST,
        reviews_from_critics DESC NULLS LAST) = 1
) m
LEFT JOIN (
    SELECT * FROM ratings QUALIFY row_number() OVER (PARTITION BY imdb_title_id
        ORDER BY total_votes DESC, weighted_average_vote DESC, mean_vote DESC) = 1
) r ON m.imdb_title_id = r.imdb_title_id
LEFT JOIN (
    SELECT imdb_title_id, list({'ordering': ordering, 'category': category, 'imdb_name_id': imdb_name_id, 'name': name}
        ORDER BY ordering NULLS FIRST, category NULLS FIRST, imdb_name_id NULLS FIRST) AS credits
    FROM (SELECT DISTINCT imdb_title_id, ordering, category, imdb_name_id FROM title_principals)
    LEFT JOIN (SELECT imdb_name_id, max(name) AS name FROM person_names GROUP BY ALL) USING (imdb_name_id)
    GROUP BY imdb_title_id
) c ON m.imdb_title_id = c.imdb_title_id
