"""Keep the six reporting views current from drops of film, rating, person and credit rows.

The views are averages and maxima, so each drop adds stored figures (sum,
count and maximum for each group) worked out from the new rows and the stored
rows they join to; nothing stored is rewritten.  A view adds up the figures
when it is read.

The rows and figures of a drop are written under an attempt's name, and count
only once the ledger lists that attempt.  A batch that is replayed after a stop
is skipped if the ledger has it, and otherwise done again under a new name, so
no row is lost or counted twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats.plans import clean
from reelstats.plans.cross import films_with_indicator
from reelstats.plans.model import role_credits
from reelstats.sources import catalog
from reelstats.sources.schemas import RAW_TABLES
from reelstats.streaming import merge

# Tables read as streams, each with the column that its stored rows are looked up by.
STREAMED = {"movies": "imdb_title_id", "ratings": "imdb_title_id",
            "title_principals": "imdb_title_id", "person_names": "imdb_name_id"}
FIGURES = "subject string, group_value string, measure string, total double, n long, most double"


def _average(measure: str) -> str:
    return (f"sum(total) FILTER (WHERE measure = '{measure}')"
            f" / nullif(sum(n) FILTER (WHERE measure = '{measure}'), 0)")


def _most(measure: str) -> str:
    return f"max(most) FILTER (WHERE measure = '{measure}')"


# View -> subject of its figures, grouping column, other columns, and the groups it keeps.
VIEWS = {
    "modeled.v_avg_income_versus_budget": (
        "genre", "genre", {"avg_gross_income": _average("usa_gross_income"), "avg_budget": _average("budget")},
        "avg_gross_income > 60000"),
    "modeled.v_max_ratings_per_writer": (
        "writer", "name", {"max_us_rating": _most("us_voters_rating"), "max_non_us_rating": _most("non_us_voters_rating")},
        "true"),
    "modeled.v_avg_gross_income_per_genre_greater_than_avg_budget": (
        "genre", "genre", {"avg_usa_gross_income": _average("usa_gross_income")},
        f"avg_usa_gross_income > (SELECT {_average('budget')} FROM figures)"),
    "reporting.v_avg_gdp_to_budget": (
        "budget", "year", {"avg_gdp": _average("GDP"), "avg_budget": _average("budget"),
                           "avg_worldwide_income": _average("worlwide_gross_income")}, "true"),
    "reporting.v_avg_population_to_vote": (
        "vote", "year", {"avg_population": _average("Population"), "avg_vote": _average("mean_vote")}, "true"),
    "reporting.v_avg_gdp_to_duration": (
        "duration", "year", {"avg_duration": _average("duration"), "avg_gdp": _average("GDP")}, "true"),
}


def figures(rows: DataFrame, subject: str, group: str, measures: list[str]) -> DataFrame:
    """Sum, count and maximum of each measure for each group of ``rows``."""
    value = {m: F.col(m).cast("double") for m in measures}
    grouped = rows.groupBy(F.col(group).cast("string").alias("group_value")).agg(*[
        F.struct(F.lit(m).alias("measure"), F.sum(v).alias("total"), F.count(v).alias("n"), F.max(v).alias("most")).alias(m)
        for m, v in value.items()])
    return grouped.select(F.lit(subject).alias("subject"), "group_value", F.inline(F.array(*measures)))


class ViewUpdates:
    """The stored rows, figures and ledger under ``folder``; the indicator tables are complete from the start."""

    def __init__(self, spark: SparkSession, folder: str, gdp_long: DataFrame, population_long: DataFrame,
                 countries: DataFrame):
        self.spark, self.folder = spark, folder
        self.gdp_long, self.population_long, self.countries = gdp_long, population_long, countries
        if not merge.path_exists(spark, f"{folder}/ledger"):
            self._record(-1, spark.createDataFrame([], FIGURES), catalog.new_run_id())

    def _record(self, batch_id: int, made: DataFrame, attempt: str) -> None:
        made.write.parquet(f"{self.folder}/figures/attempt={attempt}")
        entry = self.spark.createDataFrame([(batch_id, attempt)], "batch long, attempt string")
        entry.coalesce(1).write.mode("append").parquet(f"{self.folder}/ledger")

    def _ledger(self) -> DataFrame:
        return self.spark.read.schema("batch long, attempt string").parquet(f"{self.folder}/ledger")

    def _stored(self, name: str, schema: StructType) -> DataFrame:
        rows = merge.stored_rows(self.spark, f"{self.folder}/rows/{name}", schema)
        if "attempt" not in rows.columns:
            return rows
        return rows.join(self._ledger().select("attempt"), "attempt", "left_semi").drop("attempt")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one drop: a column ``table`` and a struct column for each streamed table."""
        if not self._ledger().where(F.col("batch") == batch_id).isEmpty():
            return
        attempt = catalog.new_run_id()
        arrived = catalog.kept(batch)
        old, new = {}, {}
        for name, key in STREAMED.items():
            rows = arrived.where(F.col("table") == name).select(f"{name}.*")
            stored = self._stored(name, rows.schema)
            path = f"{self.folder}/rows/{name}/attempt={attempt}"
            merge.append_rows(merge.new_rows(rows, stored, key), path)
            old[name], new[name] = stored.drop(merge.BUCKET), merge.merged_table(self.spark, path, rows.schema)
        self._record(batch_id, self.added(old, new), attempt)

    def added(self, old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
        """The figures that ``new`` rows add to those of ``old``.

        Every join starts from new rows.  A joined row counts once, with the first of its tables that is new.
        """
        every = {name: old[name].unionByName(new[name]) for name in new}
        films = clean.clean_money(new["movies"])
        located = clean.clean_countries(films)
        american, mexican = F.col("country") == "United States", F.col("country") == "Mexico"

        def votes(movies: DataFrame, ratings: DataFrame) -> DataFrame:
            home = clean.clean_countries(clean.clean_money(movies)).where(american)
            home = films_with_indicator(home, self.population_long, self.countries, "Population")
            return (home.select("imdb_title_id", "year", "Population")
                    .join(ratings.select("imdb_title_id", "mean_vote"), "imdb_title_id"))

        again = old["movies"].join(new["ratings"].select("imdb_title_id").distinct(), "imdb_title_id", "left_semi")
        title, person = "imdb_title_id", "imdb_name_id"
        rated = [
            new["ratings"].join(every["title_principals"], title).join(every["person_names"], person),
            new["title_principals"].join(old["ratings"], title).join(every["person_names"], person),
            new["person_names"].join(old["title_principals"], person).join(old["ratings"], title),
        ]
        ratings = ["us_voters_rating", "non_us_voters_rating"]
        return reduce(DataFrame.unionByName, [
            figures(films, "genre", "genre", ["usa_gross_income", "budget"]),
            figures(films_with_indicator(located.where(mexican & F.col("budget").isNotNull()), self.gdp_long,
                                         self.countries, "GDP"),
                    "budget", "year", ["GDP", "budget", "worlwide_gross_income"]),
            figures(films_with_indicator(located.where(american), self.gdp_long, self.countries, "GDP"),
                    "duration", "year", ["duration", "GDP"]),
            figures(votes(new["movies"], every["ratings"]).unionByName(votes(again, new["ratings"])),
                    "vote", "year", ["Population", "mean_vote"]),
            figures(reduce(DataFrame.unionByName, [r.select("name", *ratings) for r in rated]), "writer", "name", ratings),
        ])

    def publish(self) -> None:
        """Create or replace the six views over the stored figures."""
        for name, (subject, group, columns, kept) in VIEWS.items():
            catalog.ensure_namespace(self.spark, name.split(".")[0])
            key = "CAST(group_value AS BIGINT)" if group == "year" else "group_value"
            made = ", ".join(f"{value} AS {column}" for column, value in columns.items())
            catalog.replace_view(self.spark, name, f"""
                WITH figures AS (
                    SELECT * FROM parquet.`{self.folder}/figures` WHERE subject = '{subject}'
                    AND attempt IN (SELECT attempt FROM parquet.`{self.folder}/ledger`)),
                grouped AS (SELECT {key} AS {group}, {made} FROM figures GROUP BY group_value)
                SELECT * FROM grouped WHERE {kept}""")


def arrivals(spark: SparkSession, sources: dict[str, str], max_files_per_batch: int | None = None) -> DataFrame:
    """The streamed tables as one stream, so that all their progress is kept together.

    Of people and credits only what the writer view needs is carried.
    """
    streams = []
    for name in STREAMED:
        reader = spark.readStream.schema(RAW_TABLES[name])
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        rows = reader.parquet(sources[name])
        if name == "title_principals":
            rows = role_credits(rows, "writer").select("imdb_title_id", "imdb_name_id")
        elif name == "person_names":
            rows = rows.where("birth_year IS NOT NULL AND death_year IS NOT NULL").select("imdb_name_id", "name")
        streams.append(rows.select(F.lit(name).alias("table"), F.struct("*").alias(name)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


def view_rows(spark: SparkSession) -> DataFrame:
    """All rows of the six views: one for each view, view row and measure."""
    parts = []
    for name, (_, group, columns, _) in VIEWS.items():
        values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in columns])
        parts.append(spark.table(name).select(F.lit(name.split(".")[1]).alias("view_name"),
                                              F.col(group).cast("string").alias("group_value"), F.inline(values)))
    return reduce(DataFrame.unionByName, parts)


def update_views(updates: ViewUpdates, sources: dict[str, str], max_files_per_batch: int | None = None) -> DataFrame:
    """Take in every file of ``sources`` not seen before and return the rows of all six views."""
    updates.publish()
    query = (arrivals(updates.spark, sources, max_files_per_batch).writeStream.foreachBatch(updates.add)
             .option("checkpointLocation", f"{updates.folder}/progress").trigger(availableNow=True).start())
    query.awaitTermination()
    return view_rows(updates.spark)
