"""Sinks: namespaces, versioned tables, views and row dumps.

Every stored table is written to a new, run-stamped folder under its
namespace's location and only then is the catalog entry pointed at it.  A job
that stops half way therefore leaves the previous version readable, and a
rerun or a restart simply publishes another complete version.  Nothing is ever
deleted: earlier versions stay where they are for readers that still hold
them, and pruning them is an operator's decision.
"""

from __future__ import annotations

import datetime
import os
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


def new_run_id() -> str:
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job state: the session's ``spark.checkpoint.dir``.

    A session on a single machine may leave it unset and uses a folder inside its warehouse.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return os.path.join(_strip_scheme(spark.conf.get("spark.sql.warehouse.dir")), "_work")


def kept(df: DataFrame) -> DataFrame:
    """``df`` stored in the work folder, so that several passes over it, or a lost executor, don't work it out again."""
    path = os.path.join(work_dir(df.sparkSession), "kept", new_run_id())
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_namespace(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def namespace_location(spark: SparkSession, name: str) -> str:
    ensure_namespace(spark, name)
    return spark.catalog.getDatabase(name).locationUri


class Version(NamedTuple):
    """Written rows of a table that its catalog entry doesn't point at yet."""

    name: str
    location: str
    rows: DataFrame
    staged: str | None = None
    buckets: int = 0
    partitioned: bool = False


def write_version(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    run_id: str | None = None,
    partition_by: list[str] | None = None,
    bucket_by: tuple[str, int] | None = None,
) -> Version:
    """Write ``df`` to ``<namespace location>/<table>/<run id>`` without touching the table itself."""
    namespace, table = name.split(".", 1)
    run = run_id or new_run_id()
    location = f"{namespace_location(spark, namespace).rstrip('/')}/{table}/{run}"
    if bucket_by:
        column, n = bucket_by
        staged = f"{namespace}.`{table}__{run.replace('-', '_')}`"
        (
            df.repartition(n, column).write.format("parquet").mode("errorifexists")
            .bucketBy(n, column).sortBy(column).option("path", location)
            .saveAsTable(staged)
        )
        return Version(name, location, spark.table(staged), staged, n)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    return Version(name, location, spark.read.schema(df.schema).parquet(location), partitioned=bool(partition_by))


def switch_to(spark: SparkSession, version: Version) -> DataFrame:
    """Point the table's catalog entry at a written version and return the table."""
    name, location, staged = version.name, version.location, version.staged
    moved = not version.partitioned and _moved(spark, name, location, version.rows, version.buckets)
    if moved and staged:
        spark.sql(f"DROP TABLE {staged}")
    elif not moved:
        _drop_external(spark, name)
        if staged:
            spark.sql(f"ALTER TABLE {staged} RENAME TO {name}")
        else:
            spark.catalog.createTable(name, path=location, source="parquet")
        if version.partitioned:
            spark.sql(f"MSCK REPAIR TABLE {name}")
    return spark.table(name)


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    run_id: str | None = None,
    partition_by: list[str] | None = None,
    bucket_by: tuple[str, int] | None = None,
) -> DataFrame:
    """Store ``df`` as a new version of table ``namespace.table`` and return it.

    The catalog entry is switched to the new version once the write has succeeded.  With
    ``bucket_by=(column, n)`` the rows are hash-bucketed into ``n`` sorted
    buckets, so tables bucketed alike join on that column without a shuffle.
    Tables not created this way (managed tables) are never replaced.
    """
    return switch_to(spark, write_version(spark, df, name, run_id, partition_by, bucket_by))


def attach_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Point table ``namespace.table`` at the partitioned Parquet rows stored at ``location``, without copying them."""
    ensure_namespace(spark, name.split(".", 1)[0])
    return switch_to(spark, Version(name, location, spark.read.parquet(location), partitioned=True))


class Release:
    """New versions of many tables: all are written first, then all are switched to.

    A failure while writing leaves every stored table as it was.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.run_id = new_run_id()
        self.versions: dict[str, Version] = {}

    def put(self, name: str, df: DataFrame, bucket_by: tuple[str, int] | None = None) -> DataFrame:
        """Write a new version of a table and return its rows, read back from storage."""
        version = write_version(self.spark, df, name, self.run_id, bucket_by=bucket_by)
        self.versions[name] = version
        return version.rows

    def publish(self) -> None:
        for version in self.versions.values():
            switch_to(self.spark, version)


def _moved(spark: SparkSession, name: str, location: str, df: DataFrame, buckets: int = 0) -> bool:
    """Point an existing entry of the same columns and buckets at ``location``.

    Readers then find either the old version or the new one at any moment.
    """
    if not spark.catalog.tableExists(name) or spark.catalog.getTable(name).tableType != "EXTERNAL":
        return False
    details = {r[0]: r[1] for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
    same = [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in df.schema]
    if not same or int(details.get("Num Buckets", 0)) != buckets or "# Partition Information" in details:
        return False
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return True


def _drop_external(spark: SparkSession, name: str) -> None:
    """Remove the catalog entry of an external table; its files stay."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"refusing to replace managed table {name}")
        spark.sql(f"DROP TABLE {name}")


def replace_view(spark: SparkSession, name: str, sql: str) -> None:
    """Create or replace a permanent view over stored tables."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")


def dump_rows(df: DataFrame, folder: str) -> None:
    """Write the rows as compressed JSON lines, for inspection of a stage."""
    df.write.mode("errorifexists").option("compression", "gzip").json(folder)
