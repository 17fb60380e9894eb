"""Mixing sources to target weights.

Every source gets a target number of words.  Its documents, in a fixed
pseudo-random order, are taken whole as often as the target allows, and once
more up to a cut in that order.  The taken copies of a source form blocks; a
splitting tree hands the blocks of all sources to output shards: each node
splits its exact block quotas between its halves by a multivariate
hypergeometric draw, so every shard is a fair sample of the mix and no block is
used twice.  Within a shard the copies are shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.text import checkpointed, numbered, quoted, restored, without

WORDS = r"[^\x20\x09-\x0D]+"
FIELDS = ["size", "source_size", "target", "copies", "taken", "shards", "places"]
# Up to so many sources their plan is sent to every executor; beyond, it is joined by shuffle.
BROADCAST_SOURCES = 100_000
# Most blocks of a mix, below what numpy's hypergeometric draws can split; blocks of larger mixes hold more words.
MOST_BLOCKS = 500_000_000


def target_sizes(sizes: dict[str | None, int], weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                 most: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, weigh ``weights`` in turn and
    share ``share`` of all words.  A target stops at ``most`` times its
    source's size; the excess is shared by the others by weight.
    """
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {n: weights[k % len(weights)] for k, n in enumerate(names)}
    rest, left, out = share * sum(sizes.values()), list(names), {}
    while left:
        unit = rest / sum(weight[n] for n in left)
        full = [n for n in left if unit * weight[n] > most * sizes[n]]
        if not full:
            return out | {n: unit * weight[n] for n in left}
        for n in full:
            out[n] = float(most * sizes[n])
            rest -= out[n]
            left.remove(n)
    return out


class SplittingTree:
    """Shards of blocks: block ``b`` of source ``s`` always goes to the same shard.

    Nodes draw from a generator seeded by their place in the tree, so tasks
    and reruns agree without exchanging anything.
    """

    def __init__(self, quotas: list[int], shards: int, seed: int = 0):
        self.quotas, self.shards, self.seed = np.array(quotas, np.int64), shards, seed
        self.left: dict[tuple[int, int], np.ndarray] = {}

    def split(self, quotas: np.ndarray, low: int, high: int) -> np.ndarray:
        """The quotas of the lower half of shards ``low`` to ``high``."""
        if (low, high) not in self.left:
            total, half = int(quotas.sum()), (high - low) // 2
            draw = np.random.default_rng([self.seed, low, high])
            self.left[low, high] = draw.multivariate_hypergeometric(
                quotas, round(total * half / (high - low)), method="marginals")
        return self.left[low, high]

    def shard_of(self, source: np.ndarray, block: np.ndarray) -> np.ndarray:
        out = np.zeros(len(source), np.int32)
        todo = [(0, self.shards, self.quotas, np.arange(len(source)), block)]
        while todo:
            low, high, quotas, rows, place = todo.pop()
            if high - low == 1:
                out[rows] = low
            elif len(rows):
                left, middle = self.split(quotas, low, high), low + (high - low) // 2
                goes = place < left[source[rows]]
                todo.append((low, middle, left, rows[goes], place[goes]))
                todo.append((middle, high, quotas - left, rows[~goes], (place - left[source[rows]])[~goes]))
        return out


def plan_mix(docs: DataFrame, text: str = "text", source: str = "source", weights: tuple[float, ...] = (3, 1, 2),
             share: float = 1.5, most: int = 2, block_words: int = 20_000, shard_words: int = 5_000_000,
             seed: int = 0) -> DataFrame:
    """``docs`` with what the mix takes of each row.

    Adds ``size`` (words; 0 for null), ``source_size``, ``target`` (both of
    the row's source), ``copies``, ``taken`` (words, repeats counted), and for
    each copy its output shard (``shards``) and its place there (``places``).
    A null source is a source of its own.  Identical rows share their fate.
    Columns already called like an added one are replaced, all others kept.
    """
    spark = docs.sparkSession
    rows, names = numbered(without(docs, FIELDS))
    key = F.coalesce(F.concat(F.lit("="), F.col(names[source]).cast("string")), F.lit(""))
    # 63 bits, so that the place before the first one is a long too.
    order = F.shiftright(F.xxhash64(*rows.columns, F.lit(seed)), 1)
    rows = rows.withColumns({
        "size": F.coalesce(F.regexp_count(names[text], F.lit(WORDS)), F.lit(0)).cast("long"),
        "_source": key, "_order": order})
    # What the plan needs of the rows, identical ones together, stored once: later steps neither read nor count texts again.
    weighed = checkpointed(rows.groupBy("_source", "_order").agg(F.sum("size").alias("size")))
    ranges = F.shiftright("_order", 47)  # 65,536 ranges of the order, however many rows
    sums = weighed.groupBy("_source", ranges.alias("_range")).agg(F.sum("size").alias("size"))
    totals = {r[0]: r[1] for r in sums.groupBy("_source").agg(F.sum("size")).collect()}
    targets = target_sizes({k[1:] if k else None: v for k, v in totals.items()}, weights, share, most)
    block_words = max(block_words, sum(targets.values()) / MOST_BLOCKS)
    plan = []
    for k, name in enumerate(sorted(totals)):
        target = targets[name[1:] if name else None]
        whole = int(target // totals[name]) if totals[name] else 0
        plan.append((name, k, totals[name], float(target), whole, float(target - whole * totals[name]),
                     max(1, round(target / block_words))))
    columns = "_source string, _index int, source_size long, target double, _whole int, _rest double, _blocks long"
    small = F.broadcast if len(plan) <= BROADCAST_SOURCES else lambda df: df
    sources = spark.createDataFrame(plan, columns)

    # The cut: the last place in the order up to which a source's documents fit into the rest of its target.
    before = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    edge = (sums.withColumn("_before", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .join(small(sources.select("_source", "_rest")), "_source")
            .filter((F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("size")))
            .select("_source", "_range", "_before", "_rest"))
    upto = F.col("_before") + F.sum("size").over(Window.partitionBy("_source").orderBy("_order"))
    fits = F.col("_upto") <= F.col("_rest")
    cuts = (weighed.withColumn("_range", ranges).join(small(edge), ["_source", "_range"])
            .withColumn("_upto", upto).groupBy("_source")
            .agg(F.coalesce(F.max(F.when(fits, F.col("_order"))),
                            F.first(F.shiftleft(F.col("_range").cast("long"), 47)) - 1).alias("_cut"),
                 (F.first("_rest") - F.coalesce(F.max(F.when(fits, F.col("_upto"))), F.first("_before"))).alias("_left")))
    cuts = checkpointed(cuts)
    # One document beyond the cut fills what is left, if one comes nearer to the target than none.
    gap = F.abs(F.col("_left") - F.col("size"))
    fill = (weighed.join(small(cuts), "_source").filter((F.col("_order") > F.col("_cut")) & (gap < F.col("_left")))
            .groupBy("_source").agg(F.min_by("_order", F.struct(gap, F.col("_order"))).alias("_fill")))
    sources = sources.join(cuts.join(fill, "_source", "left"), "_source", "left")

    tree = spark.sparkContext.broadcast(SplittingTree(
        [p[6] for p in plan], max(1, round(sum(p[3] for p in plan) / shard_words)), seed))

    @F.pandas_udf("int")
    def shard_of(index: pd.Series, block: pd.Series) -> pd.Series:
        return pd.Series(tree.value.shard_of(index.to_numpy(), block.to_numpy()))

    out = rows.join(small(sources), "_source")
    more = F.when((F.col("_order") <= F.col("_cut")) | (F.col("_order") == F.col("_fill")), 1).otherwise(0)
    out = out.withColumn("copies", F.col("_whole") + more)
    block = lambda copy: F.pmod(F.xxhash64("_order", F.lit(copy)), F.col("_blocks"))
    out = out.withColumns({
        "taken": F.col("size") * F.col("copies"),
        "shards": F.slice(F.array(*[shard_of("_index", block(c)) for c in range(most)]), F.lit(1), F.col("copies")),
        "places": F.slice(F.array(*[F.xxhash64(F.lit(c), "_order") for c in range(most)]), F.lit(1), F.col("copies"))})
    return out.select(*restored(names), *FIELDS)


def draw_mix(plan: DataFrame) -> DataFrame:
    """The mixed documents: one row for each copy, by ``shard``, shuffled within it by ``place``."""
    kept = without(plan, [*FIELDS, "shard", "place", "_copy"])
    copies = plan.select(*[F.col(quoted(c)) for c in kept.columns],
                         F.explode(F.arrays_zip(F.col("shards").alias("shard"), F.col("places").alias("place"))).alias("_copy"))
    return (copies.select(*[F.col(quoted(c)) for c in kept.columns], "_copy.shard", "_copy.place")
            .repartition("shard").sortWithinPartitions("shard", "place"))
