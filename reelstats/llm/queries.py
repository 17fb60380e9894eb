"""The corpus operators applied to whole tables, with production parameters.

Each function takes the session and the folder that holds the tables, and
returns one row for each document (or query vector) with short columns: ids,
counts, scores and decisions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import (byte_bpe, centroids, chat, decontamination, language_id, lattice_lm, line_chunks, mixing, near_duplicates, toxicity,
                           vector_search, weak_quality)
from reelstats.llm.text import held_out, table


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; one fold in four is kept out of the profiles."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out("doc_id", 4, 2))
    profiles = language_id.learn_profiles(docs.filter(~F.col("held_out")))
    return (language_id.identify(docs.select("doc_id", "held_out", "text"), profiles)
            .select("doc_id", "held_out", "lang_pred", "score"))


def find_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stem from benchmark items, and from which."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.find_items(docs, table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document a mix of all sources takes, and the output shard of each copy."""
    docs = table(spark, root, "documents").select("doc_id", "source", "text")
    return mixing.plan_mix(docs).select("doc_id", "size", "source_size", "target", "taken", "shards")


def classify_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document and whether it is worth keeping."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = weak_quality.learn(docs)
    return weak_quality.score_quality(docs, model).select("doc_id", "quality_score", "keep")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches, by exact inner product, of every fiftieth vector."""
    rows = table(spark, root, "embeddings")
    return vector_search.top_k(rows, rows.filter(F.col("vec_id") % 50 == 0))


def remove_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the passages that stand in an earlier document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return line_chunks.remove_repeats(docs)


def near_duplicates_of(spark: SparkSession, root: str) -> DataFrame:
    """The class of similar documents of every document, its exact copies and its links to other texts."""
    return near_duplicates.join_similar(table(spark, root, "documents").select("doc_id", "text"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document; one fold in five is kept out of training."""
    docs = table(spark, root, "documents").select("doc_id", "text").withColumn("held_out", held_out("doc_id", 5, 0))
    labels = table(spark, root, "labels").select("doc_id", "toxic")
    model = toxicity.learn(toxicity.choose(docs.filter(~F.col("held_out")), labels))
    return toxicity.score_toxicity(docs, model).select("doc_id", "held_out", "score", "predicted")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document beside that of a word unigram; one fold in five is kept out of the model."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out("doc_id", 5, 1))
    return lattice_lm.learn_and_score(spark, docs, "held_out").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repair_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation with its roles repaired, rendered for training."""
    return chat.repair(table(spark, root, "conversations"))


def cluster_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every 64-dimensional vector, with the spread of the clusters and a digest of each centroid."""
    found = centroids.cluster(table(spark, root, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def encode_texts(spark: SparkSession, root: str) -> DataFrame:
    """Length and digest of every document's token ids, and of the bytes decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(table(spark, root, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
