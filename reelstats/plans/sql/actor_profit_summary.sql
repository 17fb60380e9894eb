SELECT p.imdb_name_id, count(DISTINCT p.imdb_title_id) AS films,
       avg(d.profit) AS avg_profit, avg(r.mean_vote) AS avg_mean_vote
FROM (
    SELECT DISTINCT t.imdb_title_id, t.imdb_name_id
    FROM title_principals t
    JOIN (SELECT imdb_title_id, min(ordering) AS first_ordering
          FROM title_principals
          WHERE category IN ('actor', 'actress') AND imdb_name_id IS NOT NULL
          GROUP BY imdb_title_id) f
      ON t.imdb_title_id = f.imdb_title_id AND t.ordering = f.first_ordering
    WHERE t.category IN ('actor', 'actress') AND t.imdb_name_id IS NOT NULL
) p
JOIN dollar_films d ON d.imdb_title_id = p.imdb_title_id
JOIN model_ratings r ON r.imdb_title_id = p.imdb_title_id
GROUP BY p.imdb_name_id
