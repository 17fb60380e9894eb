SELECT spelling, films, coalesce(s.rank, 1) AS rank, s.country_name, s.similarity
FROM lost_spellings
LEFT JOIN (
    SELECT spelling, country_name, len(list_intersect(a, b)) / (len(a) + len(b) - len(list_intersect(a, b))) AS similarity,
           row_number() OVER (PARTITION BY spelling ORDER BY similarity DESC, country_name) AS rank
    FROM (SELECT spelling, list_distinct(flatten(list_transform(regexp_extract_all(spelling, '\p{L}+'),
              lambda w: list_transform(range(1, len(w) + 1), lambda i: (' ' || w || ' ')[i:i + 2])))) AS a FROM lost_spellings)
    CROSS JOIN (SELECT country_name, list_distinct(flatten(list_transform(regexp_extract_all(lower(country_name), '\p{L}+'),
              lambda w: list_transform(range(1, len(w) + 1), lambda i: (' ' || w || ' ')[i:i + 2])))) AS b FROM gdp_wide)
    WHERE len(list_intersect(a, b)) > 0
) s USING (spelling)
WHERE coalesce(s.rank, 1) <= 3
