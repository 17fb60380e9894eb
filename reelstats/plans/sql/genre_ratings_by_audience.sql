SELECT genre, audience, count(*) AS films, sum(votes) AS votes, sum(vote * votes) / sum(votes) AS avg_vote
FROM (SELECT DISTINCT imdb_title_id, trim(unnest(string_split(genre, ','))) AS genre FROM latest_films)
JOIN (
    -- -1 stands for null, which sorts lowest; it is left out below.
    UNPIVOT (SELECT * FROM (SELECT imdb_title_id, coalesce(COLUMNS(* EXCLUDE (imdb_title_id)), -1) FROM ratings) ratings QUALIFY row_number() OVER (PARTITION BY imdb_title_id ORDER BY total_votes DESC, ratings DESC) = 1)
    ON (allgenders_0age_avg_vote, allgenders_0age_votes) AS 'allgenders_0age',
       (allgenders_18age_avg_vote, allgenders_18age_votes) AS 'allgenders_18age',
       (allgenders_30age_avg_vote, allgenders_30age_votes) AS 'allgenders_30age',
       (allgenders_45age_avg_vote, allgenders_45age_votes) AS 'allgenders_45age',
       (males_allages_avg_vote, males_allages_votes) AS 'males_allages',
       (males_0age_avg_vote, males_0age_votes) AS 'males_0age',
       (males_18age_avg_vote, males_18age_votes) AS 'males_18age',
       (males_30age_avg_vote, males_30age_votes) AS 'males_30age',
       (males_45age_avg_vote, males_45age_votes) AS 'males_45age',
       (females_allages_avg_vote, females_allages_votes) AS 'females_allages',
       (females_0age_avg_vote, females_0age_votes) AS 'females_0age',
       (females_18age_avg_vote, females_18age_votes) AS 'females_18age',
       (females_30age_avg_vote, females_30age_votes) AS 'females_30age',
       (females_45age_avg_vote, females_45age_votes) AS 'females_45age'
    INTO NAME audience VALUE vote, votes
) USING (imdb_title_id)
WHERE genre <> '' AND vote >= 0 AND votes > 0
GROUP BY genre, audience
