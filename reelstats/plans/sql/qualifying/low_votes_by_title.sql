SELECT imdb_title_id, sum(votes_1 + votes_2 + votes_3 + votes_4 + votes_5) AS total_votes FROM model_ratings WHERE non_us_voters_votes > 1000 GROUP BY imdb_title_id
