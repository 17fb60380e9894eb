"""A quality classifier learned without labels.

Simple heuristics vote on every document: junk, fine, or nothing.  They overlap
and err, so expectation-maximisation estimates from all votes how reliable each
is and how likely each pattern of votes is to mean a fine document.  With these
posterior labels a linear scorer over hashed word shapes is trained, which
also judges texts on which no heuristic votes.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.text import append_columns, by_text, slices, word_hashes

JUNK, FINE, NONE = 0, 1, 2
BINS = 1024
# Most documents the linear scorer is fitted on; votes are counted over all documents.
SAMPLE = 8_000

LETTER, UPPER, SYMBOL, BAR, SPACE = range(5)
KINDS = np.zeros((5, 256), bool)
for _byte in range(256):
    _char = chr(_byte)
    KINDS[LETTER, _byte] = _byte >= 0xC0 or _char.isascii() and _char.isalpha()
    KINDS[UPPER, _byte] = "A" <= _char <= "Z"
    KINDS[SYMBOL, _byte] = _byte < 128 and not _char.isalnum() and not _char.isspace() and _char not in ".,;:'\"()-?"
    KINDS[BAR, _byte] = _char in "|\t"
    KINDS[SPACE, _byte] = _byte < 128 and _char.isspace()
# Share of what, junk from, fine up to.
HEURISTICS = {"symbols": (0.05, 0.005), "words with symbols": (0.3, 0.05), "shouting": (0.4, 0.12), "tables": (0.15, 0.01),
              "repeated words": (0.2, 0.05), "few different words": (0.6, 0.45)}


def measures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text one share for each heuristic, and its number of words."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    joined = b"\n".join([*texts.to_pylist(), b""])
    data = np.frombuffer(joined, np.uint8)
    size = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    begins = np.concatenate(([0], np.cumsum(size)))
    letters, upper, symbols, bars, spaces = (
        by_text(np.add, kind[data].astype(np.int64), begins, 0) for kind in KINDS)
    odd = KINDS[SYMBOL][data]
    odd[1:] &= ~odd[:-1].copy()
    runs = by_text(np.add, odd.astype(np.int64), begins, 0)
    words, offsets = word_hashes(texts)
    n = np.diff(offsets)
    text = np.repeat(np.arange(len(n)), n)
    same = np.zeros(len(words), bool)
    for back in (1, 2):
        same[back:] |= (words[back:] == words[:-back]) & (text[back:] == text[:-back])
    repeated = by_text(np.add, same.astype(np.int64), offsets, 0)
    order = np.lexsort((words, text))
    fresh = np.ones(len(words), np.int64)
    fresh[1:] = (words[order][1:] != words[order][:-1]) | (text[1:] != text[:-1])
    different = by_text(np.add, fresh, offsets, 0)
    share = lambda a, b: a / np.maximum(b, 1)
    # Long fine texts repeat their common words, so what counts is how few different words 50 have.
    few = 1 - share(different, np.minimum(n, np.maximum(50, n ** 0.9)))
    return np.column_stack((share(symbols, size - spaces), share(runs, n), share(upper, letters), share(bars, n), share(repeated, n),
                            np.maximum(few, 0))), n


def votes(texts: pa.Array, fewest: int = 8) -> np.ndarray:
    """One vote of each heuristic on each text; none on texts of under ``fewest`` words."""
    values, n = measures(texts)
    junk, fine = np.array(list(HEURISTICS.values())).T
    out = np.where(values >= junk, JUNK, np.where(values <= fine, FINE, NONE))
    out[n < fewest] = NONE
    return out


def pattern(found: np.ndarray) -> np.ndarray:
    """The votes on each text as one number."""
    return found @ 3 ** np.arange(found.shape[1])


def posterior(counts: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """How likely each pattern of votes is to mean a fine document.

    ``counts`` holds the number of documents of each pattern.  Given the
    document's class, heuristics are taken to vote independently.
    """
    if not counts:
        return {}
    n = np.array(list(counts.values()), float)
    found = np.array([[p // 3 ** k % 3 for k in range(len(HEURISTICS))] for p in counts])
    seen = np.eye(3)[found]  # pattern, heuristic, vote
    fine = np.clip(0.9 - 0.6 * (found == JUNK).sum(1), 0.05, 0.95)
    for _ in range(rounds):
        chance = []
        for own in (1 - fine, fine):
            rate = np.einsum("p,phv->hv", n * own, seen) + 0.1
            chance.append(np.log((n @ own + 1) / (n.sum() + 2))
                          + np.einsum("phv,hv->p", seen, np.log(rate / rate.sum(1, keepdims=True))))
        fine = 1 / (1 + np.exp(np.clip(chance[0] - chance[1], -500, 500)))
    return {p: float(f) for p, f in zip(counts, fine)}


class Kinds(dict):
    """For ``str.translate``: letters become ``a`` or ``A``, digits ``0``; the rest stays."""

    def __missing__(self, code: int) -> int:
        char = chr(code)
        self[code] = ord("A" if char.isupper() else "a" if char.isalpha() else "0" if char.isdigit() else char)
        return self[code]


class Bins(dict):
    """The feature bin of each word, by its kinds of characters with runs shortened: ``The!!`` is ``Aa!``."""

    most = 500_000  # words remembered in a task

    def __init__(self) -> None:
        super().__init__()
        self.kinds, self.shapes = Kinds(), {}

    def __missing__(self, word: str) -> int:
        if len(self) > self.most:
            self.clear()
            self.shapes.clear()
        kinds = word.translate(self.kinds)
        if kinds not in self.shapes:
            self.shapes[kinds] = zlib.crc32(re.sub(r"(.)\1+", r"\1", kinds)[:12].encode("utf-8", "replace")) % BINS
        self[word] = self.shapes[kinds]
        return self[word]


REPEATED = zlib.crc32(b"repeated") % BINS


class Features:
    """The bin of each of a text's words; words that repeat one of the two before them share a bin of their own."""

    def __init__(self) -> None:
        self.bins = Bins()

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        found = np.fromiter(map(self.bins.__getitem__, words), np.int64, len(words))
        same = np.fromiter(map(hash, words), np.int64, len(words))
        for back in (1, 2):
            found[back:][same[back:] == same[:-back]] = REPEATED
        return found


def shares(bins: np.ndarray) -> np.ndarray:
    return np.bincount(bins, minlength=BINS).astype(np.float32) / max(len(bins), 1)


def fit(x: np.ndarray, fine: np.ndarray, steps: int = 300, rate: float = 2.0, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic regression on labels that are probabilities, both classes weighing the same."""
    weight, bias = np.zeros(x.shape[1], np.float32), 0.0
    mass = np.where(fine >= 0.5, 0.5 / max((fine >= 0.5).sum(), 1), 0.5 / max((fine < 0.5).sum(), 1)).astype(np.float32)
    square, square_bias = np.full(x.shape[1], 1e-8, np.float32), 1e-8
    for _ in range(steps):
        off = (1 / (1 + np.exp(-np.clip(x @ weight + bias, -30, 30))) - fine) * mass
        slope, slope_bias = x.T @ off + decay * weight, off.sum()
        square, square_bias = square + slope ** 2, square_bias + slope_bias ** 2
        weight, bias = weight - rate * slope / np.sqrt(square), bias - rate * slope_bias / np.sqrt(square_bias)
    return weight.astype(np.float32), float(bias)


def learn(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear scorer for ``docs``; no labels are read."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, n = np.unique(pattern(votes(part.column("text"))), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["pattern", "n"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [shares(features(t)).tobytes() for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(pattern(votes(part.column("text")))), pa.array(rows)],
                                                 names=["pattern", "x"])

    texts = docs.select(F.col(text).alias("text")).dropna()
    counts = texts.mapInArrow(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n")).collect()
    fine = posterior({r[0]: r[1] for r in sorted(counts)})
    total = sum(r[1] for r in counts)
    chosen = texts.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < (sample * (1 << 20)) // max(total, 1) + 1)
    rows = chosen.mapInArrow(describe, "pattern long, x binary").limit(2 * sample).collect()
    if not rows:
        return np.zeros(BINS, np.float32), 0.0
    x = np.frombuffer(b"".join(bytes(r["x"]) for r in rows), np.float32).reshape(-1, BINS)
    return fit(x, np.array([fine.get(r["pattern"], 0.5) for r in rows], np.float32))


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text") -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1, higher: better) and ``keep`` (score of 0.5 or more).

    A text that is null or has no word has nothing to judge: its score is 0 and it isn't kept.
    """
    weight, bias = model

    def scorer():
        features = Features()

        def score(texts: pa.Array) -> list:
            found = [features(t) for t in texts.to_pylist()]
            value = np.array([weight[f].mean() + bias if len(f) else -np.inf for f in found])
            chance = 1 / (1 + np.exp(-np.clip(value, -700, 30)))
            chance[np.isinf(value)] = 0
            return [pa.array(chance, pa.float64()), pa.array(chance >= 0.5)]
        return score

    return append_columns(docs, text, [T.StructField("quality_score", T.DoubleType()),
                                       T.StructField("keep", T.BooleanType())], scorer)
