"""Spark settings the jobs are designed for, and a session builder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and partition counts from runtime sizes,
# splits skewed join partitions, and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def sizing_conf(input_bytes: int, largest_film_table_bytes: int | None = None,
                partition_bytes: int = 256 << 20, bucket_bytes: int = 512 << 20) -> dict[str, str]:
    """Partition and bucket counts for an input of ``input_bytes``.

    Shuffles start with one partition per ``partition_bytes`` of input (AQE
    then merges small ones), so no task holds more than it can sort in
    memory.  Stored film tables get one bucket per ``bucket_bytes`` of the
    largest of them, rounded up to a power of two.  For 100 TiB of input with
    a 20 TiB credit table: 409,600 initial shuffle partitions, 65,536 buckets.
    """
    partitions = max(8, -(-input_bytes // partition_bytes))
    table = largest_film_table_bytes or input_bytes
    buckets = 8
    while buckets * bucket_bytes < table:
        buckets *= 2
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "reelstats.film_buckets": str(buckets),
    }


def build_session(master: str | None = None, app_name: str = "reelstats",
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
