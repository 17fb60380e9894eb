SELECT n.imdb_title_id, n.role, n.name, coalesce(any_value(b.candidates), 0) AS candidates, any_value(b.id) AS imdb_name_id,
       CASE WHEN any_value(b.id) IS NOT NULL AND any_value(b.credited) > 0 THEN any_value(b.id_credited) > 0 END AS agrees
FROM written_names n
LEFT JOIN (
    SELECT imdb_title_id, role, name, count(*) AS candidates,
           CASE WHEN count(*) FILTER (evidence = best) = 1 THEN min(id) FILTER (evidence = best) END AS id,
           count(*) FILTER (is_credited) AS credited,
           count(*) FILTER (is_credited AND evidence = best) AS id_credited
    FROM (SELECT *, max(evidence) OVER (PARTITION BY imdb_title_id, role, name) AS best FROM name_evidence)
    GROUP BY ALL
) b ON n.imdb_title_id = b.imdb_title_id AND n.role = b.role AND n.name = b.name
GROUP BY n.imdb_title_id, n.role, n.name
