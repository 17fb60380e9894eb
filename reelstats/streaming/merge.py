"""Keep a modeled movies table current from a folder of movie drops.

New files in the drop folder are read as a stream.  Each micro-batch is
reduced to its distinct rows and merged into the target table: a row is
appended only if no identical row (all columns equal, null equal to null) is
stored already.  The stream's checkpoint records which files were consumed,
and the merge itself is idempotent, so a batch replayed after a stop adds
nothing twice and a restart resumes where the last run ended.

The target is partitioned by a hash bucket of the key column (the title id),
so each batch compares itself only with the stored buckets it touches rather
than with the whole table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from reelstats.operators.skew import row_bound_holds

# Partition column of the stored table (a visible name: Spark skips folders starting with "_").
BUCKET = "merge_bucket"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _bucket_of(key: str | None, columns: list[str], buckets: int) -> Column:
    hashed = F.xxhash64(F.col(key)) if key else F.xxhash64(*[F.col(c) for c in columns])
    return F.pmod(hashed, F.lit(buckets)).cast("int")


def stored_rows(spark: SparkSession, target_path: str, schema: StructType) -> DataFrame:
    """The stored table, bucket column included (empty if nothing is stored)."""
    full = StructType(list(schema.fields) + [StructField(BUCKET, IntegerType())])
    if not path_exists(spark, target_path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(target_path)


def new_rows(batch: DataFrame, stored: DataFrame, key: str | None = "imdb_title_id",
             buckets: int = 64, max_broadcast_keys: int = 1_000_000) -> DataFrame:
    """Distinct rows of ``batch`` not already in ``stored``, with their bucket.

    Only the stored buckets the batch touches are read (at most ``buckets``
    values, so the list is bounded), and when a ``key`` is given only stored
    rows sharing a key with the batch take part; the batch's keys are
    broadcast when there are at most ``max_broadcast_keys`` of them.
    """
    columns = batch.columns
    fresh = batch.distinct().withColumn(BUCKET, _bucket_of(key, columns, buckets))
    touched = [r[0] for r in fresh.select(BUCKET).distinct().collect()]
    candidates = stored.where(F.col(BUCKET).isin(touched))
    if key is not None:
        keys = fresh.select(key).distinct()
        if row_bound_holds(keys, max_broadcast_keys):
            keys = F.broadcast(keys)
        candidates = candidates.join(keys, key, "left_semi")
    cond = reduce(lambda a, b: a & b, [fresh[c].eqNullSafe(candidates[c]) for c in columns])
    return fresh.join(candidates, cond, "left_anti")


def merge_batch(spark: SparkSession, batch: DataFrame, target_path: str,
                key: str | None = "imdb_title_id", buckets: int = 64) -> None:
    """Append the batch's new distinct rows to the table at ``target_path``."""
    stored = stored_rows(spark, target_path, batch.schema)
    append_rows(new_rows(batch, stored, key, buckets), target_path)


def append_rows(added: DataFrame, target_path: str) -> None:
    """Append rows with their buckets; those of a bucket meet in one task, or few, so a batch writes few files."""
    added.hint("rebalance", BUCKET).write.mode("append").partitionBy(BUCKET).parquet(target_path)


def merged_table(spark: SparkSession, target_path: str, schema: StructType) -> DataFrame:
    """The stored rows with the input columns only."""
    return stored_rows(spark, target_path, schema).drop(BUCKET)


def merge_movie_drops(
    spark: SparkSession,
    source_dir: str,
    target_path: str,
    checkpoint_path: str,
    schema: StructType,
    file_glob: str | None = None,
    key: str | None = "imdb_title_id",
    max_files_per_batch: int | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Merge every not-yet-seen drop file into the target and return the table.

    Runs until the files present at start are consumed (``availableNow``),
    which suits a scheduled job; the same function with a continuous trigger
    keeps a long-running stream.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    stream = reader.parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(
            lambda batch, _batch_id: merge_batch(spark, batch, target_path, key, buckets)
        )
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return merged_table(spark, target_path, schema)
