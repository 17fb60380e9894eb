"""The six reporting views, defined in SQL over the stored tables.

Views are resolved when read, so they reflect the latest refresh of the
tables they name without being recreated.
"""

from __future__ import annotations

# Stored table names.
MOVIES_CLEAN = "modeled.movies_clean"
MOVIES_GEO = "modeled.movies_geo"
RATINGS = "modeled.ratings"
WRITERS_CLEAN = "modeled.writers_clean"
COUNTRIES = "indicators.countries"
GDP = "indicators.gdp"
POPULATION = "indicators.population"

V_INCOME_VERSUS_BUDGET = f"""
SELECT genre, avg(usa_gross_income) AS avg_gross_income, avg(budget) AS avg_budget
FROM {MOVIES_CLEAN}
GROUP BY genre
HAVING avg(usa_gross_income) > 60000
"""

V_MAX_RATINGS_PER_WRITER = f"""
SELECT w.name, max(r.us_rating) AS max_us_rating, max(r.non_us_rating) AS max_non_us_rating
FROM (SELECT imdb_title_id, max(us_voters_rating) AS us_rating, max(non_us_voters_rating) AS non_us_rating
      FROM {RATINGS} GROUP BY imdb_title_id) r
JOIN {WRITERS_CLEAN} w ON r.imdb_title_id = w.imdb_title_id
GROUP BY w.name
"""

V_GROSS_ABOVE_AVG_BUDGET = f"""
SELECT genre, avg(usa_gross_income) AS avg_usa_gross_income
FROM {MOVIES_CLEAN}
GROUP BY genre
HAVING avg(usa_gross_income) > (SELECT avg(budget) FROM {MOVIES_CLEAN})
"""

V_GDP_TO_BUDGET = f"""
SELECT avg(g.gdp) AS avg_gdp, avg(m.budget) AS avg_budget,
       avg(m.worlwide_gross_income) AS avg_worldwide_income, m.year
FROM {GDP} g
JOIN {COUNTRIES} c ON g.country_id = c.country_id
JOIN {MOVIES_GEO} m ON c.country_name = m.country AND m.year = g.year
WHERE m.country = 'Mexico' AND m.budget IS NOT NULL
GROUP BY m.year
"""

V_POPULATION_TO_VOTE = f"""
SELECT avg(p.population) AS avg_population, m.year, avg(r.mean_vote) AS avg_vote
FROM {POPULATION} p
JOIN {COUNTRIES} c ON p.country_id = c.country_id
JOIN {MOVIES_GEO} m ON c.country_name = m.country AND m.year = p.year
JOIN {RATINGS} r ON r.imdb_title_id = m.imdb_title_id
WHERE m.country = 'United States'
GROUP BY m.year
"""

V_GDP_TO_DURATION = f"""
SELECT avg(m.duration) AS avg_duration, m.year, avg(g.gdp) AS avg_gdp
FROM {GDP} g
JOIN {COUNTRIES} c ON g.country_id = c.country_id
JOIN {MOVIES_GEO} m ON c.country_name = m.country AND m.year = g.year
WHERE m.country = 'United States'
GROUP BY m.year
"""

# View name -> (definition, stored tables it reads).
VIEWS: dict[str, tuple[str, tuple[str, ...]]] = {
    "modeled.v_avg_income_versus_budget": (V_INCOME_VERSUS_BUDGET, (MOVIES_CLEAN,)),
    "modeled.v_max_ratings_per_writer": (V_MAX_RATINGS_PER_WRITER, (RATINGS, WRITERS_CLEAN)),
    "modeled.v_avg_gross_income_per_genre_greater_than_avg_budget": (
        V_GROSS_ABOVE_AVG_BUDGET, (MOVIES_CLEAN,)),
    "reporting.v_avg_gdp_to_budget": (V_GDP_TO_BUDGET, (GDP, COUNTRIES, MOVIES_GEO)),
    "reporting.v_avg_population_to_vote": (
        V_POPULATION_TO_VOTE, (POPULATION, COUNTRIES, MOVIES_GEO, RATINGS)),
    "reporting.v_avg_gdp_to_duration": (V_GDP_TO_DURATION, (GDP, COUNTRIES, MOVIES_GEO)),
}
