"""Joining documents whose sets of five-word shingles are at least 0.8 similar.

Candidates come from a forest of prefix tries over MinHash signatures: two
documents are compared if they share a prefix in at least one trie.  The
prefix starts at full length and is shortened until a pair right at the
threshold is found with the target probability.  Every candidate pair is then
verified on its real shingles.

Equal texts are one node of the join.  A prefix shared by very many documents
is split into blocks, and each pair of blocks is compared in a task of its own.
A task returns the number of links of each document and just enough links to
connect what is similar, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.text import (append_columns, by_text, checkpointed, mixed, powers, quoted, shingle_hashes,
                                word_hashes)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 8
LONGEST_PREFIX = 8
TARGET_RECALL = 0.99
# Most documents of one prefix that are compared with each other in a single task.
BLOCK = 800
SEED = np.uint64(0x2545F4914F6CDD1D)


def prefix_length(trees: int, threshold: float, recall: float, longest: int = LONGEST_PREFIX) -> int:
    """The longest prefix at which a pair at the threshold shares one of the tries with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def signatures(texts: pa.Array, trees: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each text: two hashes of its words in order, one prefix for each trie, and its number of words."""
    words, offsets = word_hashes(texts)
    place = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
    longest = int(np.diff(offsets).max(initial=0))
    content = np.column_stack([by_text(np.add, mixed(words + s) * powers(b, longest)[place], offsets, np.uint64(0))
                               for s, b in ((SEED, SEED), (np.uint64(1), SEED * np.uint64(3)))])
    shingles, begins = shingle_hashes(words, offsets, SHINGLE_WORDS)
    prefixes = np.zeros((len(texts), trees), np.uint64)
    for k, seed in enumerate(powers(SEED, trees * length + 1)[1:]):
        smallest = by_text(np.minimum, mixed(shingles ^ seed), begins, np.uint64(0))
        prefixes[:, k // length] = mixed(prefixes[:, k // length] * SEED + smallest)
    return content, prefixes, np.diff(offsets)


def with_signatures(docs: DataFrame, text: str, trees: int, length: int) -> DataFrame:
    fields = [T.StructField("_a", T.LongType()), T.StructField("_b", T.LongType()),
              T.StructField("_prefixes", T.ArrayType(T.LongType()))]

    def scorer():
        def score(texts: pa.Array) -> list:
            content, prefixes, n = signatures(texts, trees, length)
            offsets = pa.array(np.arange(len(n) + 1) * trees, pa.int32())
            none = n == 0
            return [pa.array(content[:, 0].view(np.int64), mask=none), pa.array(content[:, 1].view(np.int64), mask=none),
                    pa.ListArray.from_arrays(offsets, pa.array(prefixes.ravel().view(np.int64)))]
        return score
    return append_columns(docs, text, fields, scorer)


def similar(a: list[np.ndarray], b: list[np.ndarray], wanted: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the ``wanted`` pairs of shingle sets reach the threshold."""
    out = np.zeros(wanted.shape, bool)
    na, nb = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    # Sets of too different sizes can't be similar.
    wanted = wanted & (np.minimum.outer(na, nb) >= threshold * np.maximum.outer(na, nb))
    if wanted.sum() <= 4 * (len(a) + len(b)):
        for i, j in np.argwhere(wanted):
            shared = len(np.intersect1d(a[i], b[j], assume_unique=True))
            out[i, j] = shared >= threshold * (na[i] + nb[j] - shared)
        return out
    left, right = np.concatenate(a), np.concatenate(b)
    common = np.intersect1d(left, right)
    rows = [np.repeat(np.arange(len(n)), n) for n in (na, nb)]
    at = [np.searchsorted(common, x) for x in (left, right)]
    held = [np.isin(x, common) for x in (left, right)]
    shared = np.zeros(wanted.shape, np.float32)
    for low in range(0, len(common), 4096):
        x, y = (np.zeros((len(n), 4096), np.float32) for n in (na, nb))
        for table, row, place, known in zip((x, y), rows, at, held):
            own = known & (place >= low) & (place < low + 4096)
            table[row[own], place[own] - low] = 1
        shared += x @ y.T
    return wanted & (shared >= threshold * (np.add.outer(na, nb) - shared) - 1e-3)


def linked(rows: list[dict], threshold: float) -> pa.RecordBatch | None:
    """The links within one group: of each linked node its count, and the node that stands for its component here.

    A pair that shares several tries is compared in the first of them only.
    """
    rows = list({r["node"]: r for r in rows}.values())
    trie, block = rows[0]["trie"], np.array([r["block"] for r in rows])
    prefixes = np.array([r["prefixes"] for r in rows])
    one, other = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    wanted = np.ones((len(one), len(other)), bool)
    for k in range(trie):
        wanted &= prefixes[one, None, k] != prefixes[None, other, k]
    if block.min() == block.max():
        wanted = np.triu(wanted, 1)
    if not wanted.any():
        return None
    words, offsets = word_hashes(pa.array([r["text"] for r in rows], pa.string()))
    shingles, begins = shingle_hashes(words, offsets, SHINGLE_WORDS)
    sets = [np.unique(shingles[i:j]) for i, j in zip(begins[:-1], begins[1:])]
    i, j = np.nonzero(similar([sets[k] for k in one], [sets[k] for k in other], wanted, threshold))
    i, j = one[i], other[j]
    count, root = np.bincount(np.concatenate((i, j)), minlength=len(rows)), components(len(rows), i, j)
    own, nodes = np.flatnonzero(count), np.array([r["node"] for r in rows])
    return pa.RecordBatch.from_arrays([pa.array(nodes[own]), pa.array(count[own]), pa.array(nodes[root[own]])],
                                      names=["node", "links", "to"])


def compare(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """The links of every group of rows with the same trie, prefix and pair of blocks, which come sorted by these."""
    key, group = None, []
    for row in (row for batch in batches for row in batch.to_pylist()):
        now = (row["trie"], row["prefix"], row["pair"])
        if now != key:
            if len(group) > 1 and (found := linked(group, threshold)):
                yield found
            key, group = now, []
        group.append(row)
    if len(group) > 1 and (found := linked(group, threshold)):
        yield found


def components(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest member of each of ``n`` nodes' component."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` (its smallest node) for links between ``node`` and ``to``.

    Each round points every node at its smallest neighbour and that one's at
    it, so chains halve and stars stay; a hot node's links are only counted
    and joined, never gathered.
    """
    edges = checkpointed(links.select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to"))
                         .filter("node != to").distinct())
    while True:
        # Large star: a node's larger neighbours point at its smallest one.
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = (both.join(least, "node").filter("to > node")
                 .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        # Small star: a node and its smaller neighbours point at the smallest of them.
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = (large.join(least, "node").filter("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
                 .union(least.select("node", F.col("least").alias("to")))).distinct()
        new = checkpointed(small)
        if new.groupBy("node").count().filter("count > 1").isEmpty() and new.join(
                new.select(F.col("node").alias("to")), "to", "left_semi").isEmpty():
            return new.select("node", F.col("to").alias("group"))
        edges = new


def similar_groups(docs: DataFrame, doc_id: str, text: str, threshold: float, recall: float, trees: int,
                   block: int) -> DataFrame:
    """One row for each row of ``docs``: ``key`` (id and text hash), ``first`` (the least key of its class),
    ``copies`` and ``links``."""
    length = prefix_length(trees, threshold, recall)
    key = F.struct(F.col(quoted(doc_id)).alias("id"), F.xxhash64(quoted(text)).alias("hash"))
    rows = docs.select(key.alias("key"), F.col(quoted(text)).alias("text"))
    signed = checkpointed(with_signatures(rows, "text", trees, length).drop("text"))
    # One node for each different sequence of words.
    nodes = (signed.filter(F.col("_a").isNotNull()).groupBy(F.col("_a").alias("node"), "_b")
             .agg(F.min("key").alias("key"), F.count("*").alias("copies"), F.first("_prefixes").alias("prefixes")))
    tries = nodes.select("node", "key", "prefixes", F.posexplode("prefixes").alias("trie", "prefix"))
    shared = tries.groupBy("trie", "prefix").agg(F.count("*").alias("n")).filter("n > 1")
    members = (tries.join(shared, ["trie", "prefix"])
               .withColumn("blocks", F.ceil(F.col("n") / block).cast("int"))
               .groupBy("key").agg(F.first("node").alias("node"), F.first("prefixes").alias("prefixes"),
                                   F.collect_list(F.struct("trie", "prefix", "blocks")).alias("places")))
    own = F.pmod(F.xxhash64("node"), F.col("place.blocks")).cast("int")
    groups = (rows.join(members, "key")
              .select("node", "text", "prefixes", F.explode("places").alias("place"))
              .withColumn("block", own)
              .select("node", "text", "prefixes", "place.trie", "place.prefix", "block", "place.blocks",
                      F.explode(F.expr("sequence(0, place.blocks - 1)")).alias("other"))
              .withColumn("pair", F.least("block", "other").cast("long") * F.col("blocks") + F.greatest("block", "other"))
              .drop("blocks", "other")
              .repartition("trie", "prefix", "pair").sortWithinPartitions("trie", "prefix", "pair"))
    found = checkpointed(groups.mapInArrow(lambda b: compare(b, threshold), "node long, links long, to long"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (nodes.select("node", "key", "copies").join(connected(found), "node", "left").join(counts, "node", "left")
               .withColumn("group", F.coalesce("group", "node")))
    first = classes.groupBy("group").agg(F.min("key").alias("first"))
    classes = classes.join(first, "group").select(F.col("node").alias("_a"), "first", "copies", "links")
    return (signed.select("key", "_a").join(classes, "_a", "left")
            .select("key", F.coalesce("first", "key").alias("first"), F.coalesce("copies", F.lit(1)).alias("copies"),
                    F.coalesce("links", F.lit(0)).alias("links")))


def join_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD,
                 recall: float = TARGET_RECALL, trees: int = TREES, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``class_id``, ``copies`` and ``links`` of every row of ``docs``.

    ``class_id`` is the smallest id of all documents that similarity connects,
    ``copies`` the number of rows with the same words in the same order, this
    one included, and ``links`` the number of different texts similar to this
    one.  Case and punctuation don't count.  A text that is null or has no
    words is similar to nothing: its class is its own id, with 1 copy.  Null
    ids sort first.
    """
    return (similar_groups(docs, doc_id, text, threshold, recall, trees, block)
            .select(F.col("key.id").alias(doc_id), F.col("first.id").alias("class_id"), "copies", "links"))


def keep_first(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD,
               recall: float = TARGET_RECALL, trees: int = TREES, block: int = BLOCK) -> DataFrame:
    """``docs`` with one row of each class of similar documents, that of the smallest id.

    Rows that repeat an id and its text count as one document and leave one row.
    """
    first = (similar_groups(docs, doc_id, text, threshold, recall, trees, block)
             .filter("key = first").select("key").distinct())
    packed = docs.select(F.struct(F.col(quoted(doc_id)).alias("id"), F.xxhash64(quoted(text)).alias("hash")).alias("key"),
                         F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("row"))
    return packed.join(first, "key").groupBy("key").agg(F.first("row").alias("row")).select("row.*")
