"""Helpers the corpus operators share: words, Arrow batches, folds and checkpoints.

A *word* is a run of digits, ASCII letters (lower-cased) and characters beyond
ASCII; everything else separates words.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Odd multipliers for polynomial hashes modulo 2**64, and for the final mixing.
LETTER_BASE, WORD_BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
SLICE_BYTES = 4 << 20

_bytes = np.arange(256, dtype=np.uint8)
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
IN_WORD = (_bytes >= 128) | ((_bytes >= 48) & (_bytes <= 57)) | ((LOWER >= 97) & (LOWER <= 122))


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` less the columns called like ``names``, compared as Spark does, without case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(quoted(c)) for c in df.columns if c.lower() not in taken])


def numbered(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with its columns called ``input_0``, ``input_1``, ..., and the new name of each.

    No column that an operator adds can then clash with one of the caller's; ``restored`` gives them back.
    """
    names = {c: f"input_{k}" for k, c in enumerate(df.columns)}
    return df.toDF(*names.values()), names


def restored(names: dict[str, str]) -> list[Column]:
    return [F.col(new).alias(old) for old, new in names.items()]


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a row is in the held-out fold of its id; a null id never is."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in pieces of about ``most`` bytes of ``column``."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(size, dtype=np.int64) // most
    starts = np.flatnonzero(np.diff(piece, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def append_columns(df: DataFrame, column: str, fields: list[T.StructField],
                   scorer: Callable[[], Callable[[pa.Array], list]]) -> DataFrame:
    """``df`` with ``fields`` computed from the text in ``column``.

    ``scorer`` runs once in each task and returns a function from an array of
    texts to one array for each field.  Columns already called like a field
    are replaced.
    """
    kept = without(df, [f.name for f in fields])
    schema = T.StructType([*kept.schema.fields, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer()
        for batch in batches:
            for part in slices(batch, column):
                made = score(part.column(column))
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, made)], names=schema.names)

    return kept.mapInArrow(run, schema)


def mixed(x: np.ndarray) -> np.ndarray:
    """A finishing permutation of 64-bit hashes whose bits all depend on each other."""
    x = (x ^ (x >> np.uint64(33))) * MIX[0]
    x = (x ^ (x >> np.uint64(33))) * MIX[1]
    return x ^ (x >> np.uint64(33))


def powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate(([np.uint64(1)], np.full(max(n - 1, 0), base))), dtype=np.uint64)


def word_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all words of all texts, where each word begins in them, and where each text's words begin.

    Both places have an entry more than there are words or texts.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    data = LOWER[np.frombuffer(b"\n".join([*texts.to_pylist(), b""]), np.uint8)]
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    inside = IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    begins = np.concatenate(([0], np.cumsum(edges[1::2] - edges[::2])))
    return data[inside], begins, np.searchsorted(edges[::2], np.concatenate(([0], np.cumsum(size + 1))))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts, and where each text's words begin.

    The second array has one entry more than there are texts; null texts have no words.
    """
    letters, begins, offsets = word_letters(texts)
    return hashed_words(letters, begins), offsets


def hashed_words(letters: np.ndarray, begins: np.ndarray) -> np.ndarray:
    lengths = np.diff(begins)
    if not len(lengths):
        return np.zeros(0, np.uint64)
    place = np.arange(len(letters)) - np.repeat(begins[:-1], lengths)
    return mixed(np.add.reduceat(letters.astype(np.uint64) * powers(LETTER_BASE, int(lengths.max()))[place], begins[:-1]))


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words, and where each text's begin.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    counts = np.diff(offsets)
    made = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    begins = np.concatenate(([0], np.cumsum(made)))
    at = np.arange(begins[-1]) - np.repeat(begins[:-1] - offsets[:-1], made)
    end, out = np.repeat(offsets[1:], made), np.zeros(len(at), np.uint64)
    for k, power in enumerate(powers(WORD_BASE, n)):
        inside = at + k < end
        out += np.where(inside, words[np.minimum(at + k, len(words) - 1)] * power, np.uint64(0)) if len(words) else out
    return mixed(out), begins


def by_text(ufunc: np.ufunc, values: np.ndarray, begins: np.ndarray, empty) -> np.ndarray:
    """``ufunc`` reduced over each text's own values; ``empty`` for texts without any."""
    out = np.full(len(begins) - 1, empty, values.dtype)
    some = np.diff(begins) > 0
    if some.any():
        out[some] = ufunc.reduceat(values, begins[:-1][some])
    return out


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that all executors share: the session's ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not re.match(r"local(\[|$)", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared folder, without its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` written to a new Parquet table in the shared folder and read again."""
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")
