"""Finding benchmark questions and answers inside documents.

Every item is cut into windows of ten consecutive words.  One Aho-Corasick
automaton over all windows reads each document's words once, whatever the
number of items.  Words are compared without case and punctuation; the spans
found are given as character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.text import WORD, append_columns, checkpointed, quoted, without

WINDOW = 10
# Bytes of benchmark text in one automaton; a larger benchmark is scanned in several passes.
BLOCK_BYTES = 16 << 20
ORIGINAL_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
FIELDS = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
          T.StructField("items", T.ArrayType(T.StringType())), T.StructField("spans", T.ArrayType(SPAN))]


def words_of(text: str | None) -> list[str]:
    return [w.decode() for w in WORD.findall((text or "").encode().lower())]


def windows(words: list[str], size: int) -> Iterator[str]:
    for k in range(max(1, len(words) - size + 1) if words else 0):
        yield f" {' '.join(words[k:k + size])} "


def build_automaton(items: list[tuple[str, str]], size: int) -> ahocorasick.Automaton:
    """Each window leads to its length and to the ids of the items that hold it."""
    holders: dict[str, set[str]] = {}
    for item, text in items:
        for window in windows(words_of(text), size):
            holders.setdefault(window, set()).add(item)
    automaton = ahocorasick.Automaton()
    for window, ids in holders.items():
        automaton.add_word(window, (len(window), frozenset(ids)))
    automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, set[int], set[str]]:
    """The number of words, the places of the words hit, and the ids of the items found."""
    words = words_of(text)
    found = list(automaton.iter(f" {' '.join(words)} ")) if len(automaton) and words else []
    if not found:
        return len(words), set(), set()
    begins = np.cumsum([0, *(len(w) + 1 for w in words)])  # of the space before each word
    ends = np.array([end for end, _ in found])
    first = np.searchsorted(begins, ends - np.array([length for _, (length, _) in found]) + 1)
    last = np.searchsorted(begins, ends)
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, last, -1)
    return len(words), set(np.flatnonzero(np.cumsum(edge)).tolist()), set().union(*(ids for _, (_, ids) in found))


def spans_of(text: str, hit: set[int]) -> list[dict[str, int]]:
    """Character ranges of the original text that cover runs of hit words."""
    out: list[dict[str, int]] = []
    for k, match in enumerate(ORIGINAL_WORD.finditer(text)):
        if k in hit:
            if k - 1 in hit:
                out[-1]["end"] = match.end()
            else:
                out.append({"start": match.start(), "end": match.end()})
    return out


def find_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
               item_text: str = "text", size: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` (sorted) and ``spans``.

    An item of fewer words than a window is one window; an item without words
    is never found, and neither is an item with a null id.  A null text has no
    words.  The benchmark is sent to the executors in blocks of bounded size;
    with more than one, each pass adds its finds to those of the passes before.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).dropna()
    size_of = F.octet_length("text") + F.octet_length("item")
    total = items.agg(F.coalesce(F.sum(size_of), F.lit(0))).first()[0]
    blocks = max(1, -(-total // block_bytes))
    out = without(docs, [f.name for f in FIELDS])
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        out = scanned(out, [tuple(r) for r in own.distinct().collect()], text, size, first=block == 0)
        if block + 1 < blocks:
            out = checkpointed(out)
    return out


def scanned(docs: DataFrame, items: list[tuple[str, str]], text: str, size: int, first: bool) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(items)

    def scorer():
        automaton = build_automaton(sent.value, size)

        def score(texts: pa.Array) -> list:
            rows = []
            for value in texts.to_pylist():
                n, hit, ids = scan(value, automaton)
                rows.append((n, len(hit), sorted(ids), spans_of(value, hit) if hit else []))
            return [pa.array([r[k] for r in rows], t) for k, t in enumerate(
                (pa.int64(), pa.int64(), pa.list_(pa.string()),
                 pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))))]
        return score

    if first:
        return append_columns(docs, text, FIELDS, scorer)
    before = docs.select("*", *[F.col(f.name).alias(f"_before_{f.name}") for f in FIELDS])
    after = append_columns(before, text, FIELDS, scorer)
    return (after.withColumn("items", F.array_sort(F.array_union("items", "_before_items")))
            .withColumn("spans", merged_spans(F.concat("spans", "_before_spans")))
            .withColumn("n_hit", words_inside(F.col(quoted(text)), F.col("spans")))
            .drop(*[f"_before_{f.name}" for f in FIELDS]))


def merged_spans(spans):
    """Overlapping or repeated spans as one."""
    return F.aggregate(
        F.array_sort(spans), F.array().cast(T.ArrayType(SPAN)),
        lambda done, s: F.when((F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]), F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(F.element_at(done, -1)["start"].alias("start"),
                             F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))


def words_inside(text, spans):
    return F.coalesce(F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + F.regexp_count(
        F.substring(text, s["start"] + 1, s["end"] - s["start"]), F.lit(ORIGINAL_WORD.pattern))), F.lit(0).cast("long"))
