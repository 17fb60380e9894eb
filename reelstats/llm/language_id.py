"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams (1 to 3 letters,
word edges included) in order.  A text is ranked the same way and compared with
each profile: every n-gram adds the number of places by which it is out of
place, or the profile's length if the profile lacks it.  The nearest profile
names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.text import append_columns, slices

UNDETERMINED = "und"
EDGE = 1  # stands for everything between words
_is_letter: list[np.ndarray] = []


def letter_table() -> np.ndarray:
    if not _is_letter:
        _is_letter.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _is_letter[0]


def grams(text: str) -> np.ndarray:
    """Every n-gram of the text, as code points packed into one integer; none without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    codes = np.where(letter_table()[codes], codes, EDGE)
    codes = np.concatenate(([EDGE], codes, [EDGE]))
    codes = codes[(codes != EDGE) | np.concatenate(([True], codes[:-1] != EDGE))]
    if len(codes) < 3:
        return codes[:0]
    pairs = codes[:-1] << 21 | codes[1:]
    return np.concatenate((codes[codes != EDGE], pairs, pairs[:-1] << 21 | codes[2:]))


def ranked(text: str, size: int) -> np.ndarray:
    """The text's ``size`` most frequent n-grams, the most frequent first, ties by code."""
    found, counts = np.unique(grams(text), return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(rows: DataFrame, size: int = 400, text: str = "text", lang: str = "lang") -> dict[str, list[int]]:
    """The profile of each non-null language, counted over all its texts.

    The result holds ``size`` numbers for each language and nothing else, so it
    stays small whatever the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                names, texts = part.column("lang").to_pylist(), part.column("text").to_pylist()
                for name in sorted(set(names)):
                    found = [grams(t) for n, t in zip(names, texts) if n == name]
                    codes, counts = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(codes), pa.string()), pa.array(codes), pa.array(counts)],
                        names=["lang", "gram", "n"])

    known = rows.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    totals = (known.mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in totals.withColumn("place", place).filter(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify(rows: DataFrame, profiles: dict[str, list[int]], size: int = 400, text: str = "text") -> DataFrame:
    """``rows`` with ``lang_pred`` and ``score``.

    The score is 1 less the share of the largest possible distance, from 0 to
    1.  A text that is null or has no letter gets ``und`` and 0; so does every
    text if there are no profiles.  Equal distances go to the language that
    sorts first.
    """
    names = sorted(profiles)
    places = {}
    for k, name in enumerate(names):
        for place, gram in enumerate(profiles[name]):
            places.setdefault(gram, np.full(len(names), size, np.int32))[k] = place
    known = np.array(sorted(places), np.int64)
    table = np.array([places[g] for g in sorted(places)] + [np.full(len(names), size)], np.int32)

    def scorer():
        def score(texts: pa.Array) -> list:
            found, scores = [], []
            for text in texts.to_pylist():
                own = ranked(text or "", size) if names else []
                if not len(own):
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                at = np.searchsorted(known, own)
                at[at == len(known)] = 0
                at[known[at] != own] = len(known)
                profile = table[at]
                out = np.where(profile < size, np.abs(profile - np.arange(len(own))[:, None]), size).sum(axis=0)
                best = int(out.argmin())
                found.append(names[best])
                scores.append(1 - float(out[best]) / (size * len(own)))
            return [pa.array(found, pa.string()), pa.array(scores, pa.float64())]
        return score

    return append_columns(rows, text, [T.StructField("lang_pred", T.StringType()),
                                       T.StructField("score", T.DoubleType())], scorer)
