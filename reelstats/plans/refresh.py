"""Jobs that store tables: staging ingest, film and indicator refreshes,
views, and the combined quality report.

Each stored table is published as a new version (see
``reelstats.sources.catalog``), so a rerun, or a run restarted after a stop,
leaves the same tables as one clean run.  Cleaned tables are built from the
modeled tables stored earlier in the same run.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reelstats.plans import clean, model
from reelstats.plans.layers import Layers
from reelstats.plans.views import VIEWS
from reelstats.sources import catalog
from reelstats.sources.raw import LoadedTables, RawTables, check_schema, read_csv_declared, read_csv_jagged
from reelstats.sources.schemas import RAW_TABLES

STAGING = "staging"
MODELED = "modeled"
INDICATORS = "indicators"
REPORTING = "reporting"
QUALITY = "quality"

_COUNTS = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
_VIEW_COUNTS = StructType([StructField("view_name", StringType()), StructField("row_count", LongType())])


def film_buckets(spark: SparkSession) -> tuple[str, int] | None:
    """Bucketing of the stored film tables: by title id, into the number of
    buckets set as ``reelstats.film_buckets``.

    Every film table of a run uses the same count, so joins between them on
    ``imdb_title_id`` (ratings with credits, films with ratings) need no
    shuffle when read back.  Without the setting the tables are not bucketed
    and are written by as many tasks as their plans have; large deployments
    set it from ``reelstats.session.sizing_conf``.
    """
    buckets = spark.conf.get("reelstats.film_buckets", None)
    return ("imdb_title_id", int(buckets)) if buckets else None


def _summary(spark: SparkSession, rows: list[tuple[str, int]], schema=_COUNTS) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _in_parallel(tasks: dict, workers: int = 4) -> dict:
    """Run independent store steps as concurrent Spark jobs; keep the order.

    Small tables leave most executors idle when written one after another;
    submitting them together lets the scheduler fill the cluster.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def ingest_staging(spark: SparkSession, root: str) -> DataFrame:
    """Load the six raw tables into ``staging`` under their own names.

    Every input is checked against its declared schema before anything is
    written; a mismatch fails with the table's name and leaves its staging
    table as it was.  Rows and values are stored exactly as read.
    """
    catalog.ensure_namespace(spark, STAGING)
    frames = {}
    for name, schema in RAW_TABLES.items():
        df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
        check_schema(name, df.schema, schema)
        frames[name] = df
    run_id = catalog.new_run_id()
    counts = _in_parallel({
        name: (lambda name=name, df=df: catalog.publish_table(
            spark, df, f"{STAGING}.{name}", run_id).count())
        for name, df in frames.items()
    })
    return _summary(spark, list(counts.items()))


# Tables whose rows may lack trailing fields in a CSV delivery.
JAGGED_CSV = ("person_names",)


def _read_delivery(spark: SparkSession, csv_root: str) -> dict[str, DataFrame]:
    """The six tables of a CSV delivery (``<csv_root>/<name>.csv``), once all their headers have been checked."""
    return _in_parallel({
        name: (lambda name=name, schema=schema: (read_csv_jagged if name in JAGGED_CSV else read_csv_declared)(
            spark, os.path.join(csv_root, f"{name}.csv"), schema))
        for name, schema in RAW_TABLES.items()
    })


def _stage_delivery(spark: SparkSession, csv_root: str, release: catalog.Release) -> dict[str, DataFrame]:
    frames = _read_delivery(spark, csv_root)
    return _in_parallel({
        name: (lambda name=name, df=df: release.put(f"{STAGING}.{name}", df)) for name, df in frames.items()
    })


def ingest_csv_staging(spark: SparkSession, csv_root: str) -> DataFrame:
    """Load the six tables from CSV deliveries (``<csv_root>/<name>.csv``) into
    ``staging`` with their declared names and types.

    The header of every part file must match the declared columns (spaces in indicator headers
    stand for underscores); short rows of ``person_names`` are padded with nulls.
    Any other malformed row or value fails the job and leaves all staging tables as they were.
    """
    release = catalog.Release(spark)
    staged = _stage_delivery(spark, csv_root, release)
    release.publish()
    return _summary(spark, [(name, df.count()) for name, df in staged.items()])


def refresh_from_delivery(spark: SparkSession, csv_root: str) -> DataFrame:
    """Carry a CSV delivery through staging into all modeled, cleaned and indicator tables and the views.

    Every later table is built from the newly staged rows.  All tables are
    written before the first catalog entry changes, so a bad header, row or
    value anywhere leaves readers with the previous release.  Returns the
    name and row count of every table and view.
    """
    release = catalog.Release(spark)
    staged = _stage_delivery(spark, csv_root, release)
    layers = Layers(LoadedTables(spark, staged))
    buckets = film_buckets(spark)
    _in_parallel({
        "films": lambda: _build_film_tables(
            layers, lambda name, df: release.put(f"{MODELED}.{name}", df, buckets)),
        "indicators": lambda: _build_indicator_tables(
            layers, lambda name, df: release.put(f"{INDICATORS}.{name}", df)),
    })
    release.publish()
    create_views(spark)
    tables = [*(f"{STAGING}.{name}" for name in RAW_TABLES), *(f"{MODELED}.{name}" for name in FILM_TABLES),
              *(f"{INDICATORS}.{name}" for name in INDICATOR_TABLES)]
    counts = _in_parallel({name: (lambda name=name: spark.table(name).count()) for name in [*tables, *VIEWS]})
    return _summary(spark, [(name.split(".")[1] if name in VIEWS else name, n) for name, n in counts.items()])


class StoredLayers:
    """The stored modeled tables under the names ``Layers`` uses."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def _t(self, name: str) -> DataFrame:
        return self.spark.table(name)

    movies = property(lambda self: self._t("modeled.movies"))
    ratings = property(lambda self: self._t("modeled.ratings"))
    actors = property(lambda self: self._t("modeled.actors"))
    directors = property(lambda self: self._t("modeled.directors"))
    writers = property(lambda self: self._t("modeled.writers"))
    movies_clean = property(lambda self: self._t("modeled.movies_clean"))
    movies_geo = property(lambda self: self._t("modeled.movies_geo"))
    actors_clean = property(lambda self: self._t("modeled.actors_clean"))
    directors_clean = property(lambda self: self._t("modeled.directors_clean"))
    writers_clean = property(lambda self: self._t("modeled.writers_clean"))
    gdp_long = property(lambda self: self._t("indicators.gdp_long"))
    population_long = property(lambda self: self._t("indicators.population_long"))
    countries = property(lambda self: self._t("indicators.countries"))
    gdp = property(lambda self: self._t("indicators.gdp"))
    population = property(lambda self: self._t("indicators.population"))

    _BRIDGES = {"actor": "actor_movie", "writer": "writer_movie", "director": "director_movie"}

    def bridge(self, role: str) -> DataFrame:
        return self._t(f"modeled.{self._BRIDGES[role]}")


def _snapshot_dir(spark: SparkSession, run_id: str) -> str:
    return os.path.join(catalog.work_dir(spark), "snapshots", run_id)


# In the order of the summaries.
FILM_TABLES = ["movies", "ratings", "actors", "directors", "writers", "actor_movie", "writer_movie",
               "director_movie", "movies_clean", "movies_geo", "actors_clean", "directors_clean",
               "writers_clean"]
INDICATOR_TABLES = ["gdp_long", "population_long", "countries", "gdp", "population"]


def _build_film_tables(layers: Layers, put: Callable[[str, DataFrame], DataFrame],
                       dump: Callable[[DataFrame, str, str], None] = lambda df, stage, side: None) -> None:
    """Build the eight modeled and five cleaned film tables, the cleaned ones from the stored modeled ones.

    ``put`` stores a table and returns its stored rows; ``dump`` gets the rows before and after each cleaning stage.
    """
    layers.keys_hot  # detect hot person ids once, before the parallel writes

    def roles() -> dict[str, DataFrame]:
        people = layers.placed_people().persist()  # biographies are long: shuffle them once, not for every role
        try:
            people.count()  # fills the store before the parallel joins read it
            return _in_parallel({f"{r}s": (lambda r=r: put(f"{r}s", layers.role(r, people))) for r in model.ROLES})
        finally:
            people.unpersist()

    modeled = _in_parallel({
        "roles": roles,
        "movies": lambda: put("movies", layers.movies),
        "ratings": lambda: put("ratings", layers.ratings),
        **{f"{r}_movie": (lambda r=r: put(f"{r}_movie", layers.bridge(r))) for r in model.ROLES},
    })
    modeled |= modeled.pop("roles")

    def stage(name: str, source: DataFrame, clean_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
        dump(source, name, "input")  # first, so that a failing stage leaves the rows that broke it
        stored = put(name, clean_rows(source))
        dump(stored, name, "output")
        return stored

    def movies_chain() -> None:
        movies_clean = stage("movies_clean", modeled["movies"], clean.clean_money)
        stage("movies_geo", movies_clean, clean.clean_countries)

    _in_parallel({
        "movies": movies_chain,
        **{r: (lambda r=r: stage(f"{r}s_clean", modeled[f"{r}s"],
                                 lambda df: clean.clean_role(df, r))) for r in model.ROLES},
    })


def refresh_film_tables(spark: SparkSession, root: str, dumps: bool = True) -> DataFrame:
    """Rebuild the eight modeled and five cleaned film tables.

    Before and after each cleaning stage the rows are dumped as JSON lines
    into ``<work dir>/snapshots/<run id>/<stage>/``.
    """
    run_id = catalog.new_run_id()
    snapshots = _snapshot_dir(spark, run_id)
    buckets = film_buckets(spark)
    rows: dict[str, int] = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        stored = catalog.publish_table(spark, df, f"{MODELED}.{name}", run_id, bucket_by=buckets)
        rows[name] = stored.count()
        return stored

    def dump(df: DataFrame, stage: str, side: str) -> None:
        if dumps:
            catalog.dump_rows(df, os.path.join(snapshots, stage, side))

    _build_film_tables(Layers(RawTables(spark, root)), put, dump)
    return _summary(spark, [(f"{MODELED}.{t}", rows[t]) for t in FILM_TABLES])


def _build_indicator_tables(layers: Layers, put: Callable[[str, DataFrame], DataFrame]) -> None:
    """Build the long indicator tables, the country dimension and the facts.

    The facts take their country ids from the stored countries table.
    """
    longs = _in_parallel({
        "gdp_long": lambda: put("gdp_long", layers.gdp_long),
        "population_long": lambda: put("population_long", layers.population_long),
    })
    countries = put("countries", model.model_countries(longs["gdp_long"]))
    _in_parallel({
        "gdp": lambda: put("gdp", model.model_gdp(longs["gdp_long"], countries)),
        "population": lambda: put("population", model.model_population(longs["population_long"], countries)),
    })


def refresh_indicator_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the long indicator tables, the country dimension and the facts."""
    run_id = catalog.new_run_id()
    rows: dict[str, int] = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        stored = catalog.publish_table(spark, df, f"{INDICATORS}.{name}", run_id)
        rows[name] = stored.count()
        return stored

    _build_indicator_tables(Layers(RawTables(spark, root)), put)
    return _summary(spark, [(f"{INDICATORS}.{t}", rows[t]) for t in INDICATOR_TABLES])


def create_views(spark: SparkSession, names: list[str] | None = None) -> None:
    for name in names or list(VIEWS):
        catalog.ensure_namespace(spark, name.split(".")[0])
        catalog.replace_view(spark, name, VIEWS[name][0])


def publish_views(spark: SparkSession, root: str) -> DataFrame:
    """Store the tables the views read, then create or replace all six views."""
    _in_parallel({
        "films": lambda: refresh_film_tables(spark, root, dumps=False),
        "indicators": lambda: refresh_indicator_tables(spark, root),
    })
    create_views(spark)
    rows = [(name.split(".", 1)[1], spark.table(name).count()) for name in VIEWS]
    return _summary(spark, rows, _VIEW_COUNTS)


def publish_view(spark: SparkSession, root: str, view: str) -> DataFrame:
    """Store the tables one view reads, create it, and return its rows."""
    full = next(n for n in VIEWS if n.endswith("." + view))
    needs = set(VIEWS[full][1])
    if needs & {"modeled.movies_clean", "modeled.movies_geo", "modeled.ratings", "modeled.writers_clean"}:
        _refresh_view_films(spark, root, needs)
    if needs & {"indicators.countries", "indicators.gdp", "indicators.population"}:
        refresh_indicator_tables(spark, root)
    create_views(spark, [full])
    return spark.table(full)


def _refresh_view_films(spark: SparkSession, root: str, needs: set[str]) -> None:
    """Store only the film tables a view needs, each from its stored input."""
    layers = Layers(RawTables(spark, root))
    run_id = catalog.new_run_id()

    buckets = film_buckets(spark)

    def put(name: str, df: DataFrame) -> DataFrame:
        return catalog.publish_table(spark, df, f"{MODELED}.{name}", run_id, bucket_by=buckets)

    if needs & {"modeled.movies_clean", "modeled.movies_geo"}:
        movies_clean = put("movies_clean", clean.clean_money(put("movies", layers.movies)))
        if "modeled.movies_geo" in needs:
            put("movies_geo", clean.clean_countries(movies_clean))
    if "modeled.ratings" in needs:
        put("ratings", layers.ratings)
    if "modeled.writers_clean" in needs:
        put("writers_clean", clean.clean_role(put("writers", layers.writers), "writer"))


def audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Refresh every table, run all checks over staging, modeled and cleaned
    tables, and publish the combined report as ``quality.audit_report``."""
    from reelstats.plans.audit_suite import combined_report

    _in_parallel({
        "staging": lambda: ingest_staging(spark, root),
        "films": lambda: refresh_film_tables(spark, root, dumps=False),
        "indicators": lambda: refresh_indicator_tables(spark, root),
    })
    report = combined_report(StoredLayers(spark), _StagedTables(spark))
    return catalog.publish_table(spark, report, f"{QUALITY}.audit_report")


class _StagedTables:
    """The staging tables under the raw names."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.spark.table(f"{STAGING}.{name}")
