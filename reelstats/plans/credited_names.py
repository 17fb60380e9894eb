"""Links the names written in film listings to person ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.plans.profiles import TITLE, listed

ROLES = ("director", "writer")


def link_credited_names(movies: DataFrame, people: DataFrame, principals: DataFrame) -> DataFrame:
    """Every director and writer named in a listing, with the person id it most likely means.

    Candidates are the people of exactly that name.  Being known for the film
    counts more than having the role as a profession; ``imdb_name_id`` is null
    if nobody has the name or the best evidence doesn't single out one person.
    ``agrees`` measures the link against the credits, which decide nothing.

    Films are never paired with all namesakes: the first evidence is a join on name and film, the
    second is settled once for each name and role.
    """
    named = movies.select(TITLE, F.explode(F.array(*[
        F.struct(F.lit(r).alias("role"), listed(r).alias("names")) for r in ROLES])).alias("r")).select(
        TITLE, "r.role", F.explode("r.names").alias("name")).distinct()
    candidates = people.select(F.trim("name").alias("name"), "imdb_name_id").distinct()
    professions = people.select("imdb_name_id", F.explode(listed("primary_profession")).alias("role")).where(
        F.col("role").isin(*ROLES)).distinct()
    known_for = people.select("imdb_name_id", F.explode(listed("known_for_titles")).alias(TITLE)).distinct()

    def only(ids: str = "imdb_name_id"):
        """The id if all rows of the group have the same."""
        return F.when(F.min(ids) == F.max(ids), F.min(ids))

    def settled(rows: DataFrame, by: list[str], name: str) -> DataFrame:
        return rows.groupBy(*by).agg(F.struct(only().alias("id")).alias(name))

    by_name = candidates.groupBy("name").agg(F.count(F.lit(1)).alias("candidates"), only().alias("_sole"))
    working = candidates.join(professions, "imdb_name_id")
    famous = candidates.join(known_for, "imdb_name_id")
    # The strongest evidence that anyone has decides, also when it fits several people equally well.
    best = F.coalesce("_both", "_famous", "_working", F.struct(F.col("_sole").alias("id")))["id"]
    linked = (named.join(settled(famous.join(professions, "imdb_name_id"), ["name", TITLE, "role"], "_both"), ["name", TITLE, "role"], "left")
              .join(settled(famous, ["name", TITLE], "_famous"), ["name", TITLE], "left")
              .join(settled(working, ["name", "role"], "_working"), ["name", "role"], "left")
              .join(by_name, "name", "left")
              .select(TITLE, "role", "name", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
                      best.alias("imdb_name_id")))
    credited = (principals.where(F.col("category").isin(*ROLES)).select(TITLE, F.col("category").alias("role"), "imdb_name_id")
                .distinct().join(candidates, "imdb_name_id")
                .groupBy(TITLE, "role", "name").agg(F.collect_set("imdb_name_id").alias("_credited")))
    return linked.join(credited, [TITLE, "role", "name"], "left").select(
        TITLE, "role", "name", "candidates", "imdb_name_id",
        F.array_contains("_credited", F.col("imdb_name_id")).alias("agrees"))
