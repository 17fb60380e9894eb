"""Prepares a table of documents for training, stage by stage.

``run`` applies ``STAGES`` in order.  Each stage takes all documents that the
one before kept, and its result is written to the shared checkpoint folder
before the next one reads it, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import decontamination, line_chunks, mixing, near_duplicates, weak_quality
from reelstats.llm.text import numbered, restored, table, written


def keep_fine_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    rows, names = numbered(docs)
    scored = weak_quality.score_quality(rows, weak_quality.learn(docs), names["text"])
    return scored.filter("keep").select(*restored(names))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out passages that stand in an earlier document, and drops documents of which nothing is left."""
    rows, names = numbered(docs)
    text = names["text"]
    cut = line_chunks.remove_repeats(rows, names["doc_id"], text)
    left = cut.filter((F.col("removed_lines") == 0) | (F.trim(text) != ""))
    if "n_chars" in names:
        size = names["n_chars"]
        left = left.withColumn(size, F.when(F.col("removed_lines") > 0, F.char_length(text).cast("long")).otherwise(F.col(size)))
    return left.select(*restored(names))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    rows, names = numbered(docs)
    found = decontamination.find_items(rows, table(spark, sf_dir, "benchmark"), names["text"])
    return found.filter("n_hit = 0").select(*restored(names))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents mixed to the target weights of their sources, by output ``shard`` and shuffled ``place``."""
    return mixing.draw_mix(mixing.plan_mix(docs))


STAGES = [
    ("quality classifier", keep_fine_documents),
    ("line dedup", remove_repeated_passages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made from the ``documents`` table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
