"""Toxicity scores from a small bidirectional recurrent network.

Two gated recurrent layers read a window of words in both directions and an
attention layer pools their states.  A word enters as a word vector and as the
mean of the vectors of its character n-grams, so inflected or unseen forms
still count.  The network learns from document labels: a document is toxic if
any of its windows is.  Scoring reads all overlapping windows of a text and
takes the highest.  Training and scoring are numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.text import LETTER_BASE, append_columns, hashed_words, mixed, word_letters

# Windows start so often that any passage of half a window lies whole in one.
WINDOW, STRIDE = 32, 16
BINS, WIDTH, HIDDEN = 1 << 13, 8, 8
GRAMS = (3, 5)
SMALL = 0.02
# Most labelled documents of each class that the network learns from.
SAMPLE = 1000
Model = dict[str, np.ndarray]


class Words:
    """The different words of some texts: their bins and those of their n-grams, and the windows over them."""

    def __init__(self, texts: pa.Array):
        letters, begins, offsets = word_letters(texts)
        _, first, self.word = np.unique(hashed := hashed_words(letters, begins), return_index=True, return_inverse=True)
        self.bins = (hashed[first] % np.uint64(BINS)).astype(np.int64)
        self.gram_bins, self.gram_begins = self.grams(letters, begins, first)
        n = np.diff(offsets)
        windows = np.where(n > 0, 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE)), 0)
        self.text = np.repeat(np.arange(len(n)), windows)
        turn = np.arange(len(self.text)) - np.repeat(np.cumsum(windows) - windows, windows)
        # The last window ends with the text; only texts shorter than a window are filled up.
        start = np.minimum(turn * STRIDE, np.maximum(n - WINDOW, 0)[self.text])
        place = start[:, None] + np.arange(WINDOW)
        self.filled = place < n[self.text][:, None]
        place = np.minimum(offsets[:-1][self.text][:, None] + place, max(len(self.word) - 1, 0))
        self.windows = np.where(self.filled, self.word[place], len(self.bins)) if len(self.word) else place

    @staticmethod
    def grams(letters: np.ndarray, begins: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bins of the n-grams of bytes of ``words``, whose edges are marked, and where each word's begin."""
        length = np.diff(begins)[words]
        marked = np.concatenate(([0], np.cumsum(length + 2)))
        text = np.full(marked[-1] + max(GRAMS), 32, np.uint64)
        inner = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        text[np.repeat(marked[:-1] + 1, length) + inner] = letters[np.repeat(begins[:-1][words], length) + inner]
        end, at = np.repeat(marked[1:], length + 2), np.arange(marked[-1])
        hashed = np.zeros(marked[-1], np.uint64)
        found, owners = [], []
        for n in range(1, max(GRAMS) + 1):
            hashed = hashed * LETTER_BASE + text[n - 1:n - 1 + marked[-1]]
            if n in GRAMS:
                # A word shorter than the n-gram has one that runs over its end into blanks.
                own = (at + n <= end) | (at == np.repeat(marked[:-1], length + 2))
                found.append(mixed(hashed[own] + np.uint64(n)) % np.uint64(BINS))
                owners.append(np.repeat(np.arange(len(words)), length + 2)[own])
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return (np.concatenate(found)[order].astype(np.int64),
                np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(words))))))


def new_model(seed: int = 0) -> Model:
    draw = np.random.default_rng(seed)
    shapes = {"words": (BINS, WIDTH), "grams": (BINS, WIDTH), "input": (2 * WIDTH, 6 * HIDDEN), "input_bias": (6 * HIDDEN,),
              "forth": (HIDDEN, 3 * HIDDEN), "back": (HIDDEN, 3 * HIDDEN), "attention": (2 * HIDDEN,),
              "output": (2 * HIDDEN,), "bias": (1,)}
    # Vectors start small: large random ones would let the network learn its sample by heart.
    model = {k: draw.normal(0, SMALL if k in ("words", "grams") else 0.3, s).astype(np.float32) for k, s in shapes.items()}
    return model | {"bias": np.full(1, -3, np.float32), "input_bias": np.zeros(6 * HIDDEN, np.float32)}


def embedded(model: Model, words: Words) -> np.ndarray:
    """A vector for each different word, and one of zeros for the filling."""
    out = np.zeros((len(words.bins) + 1, 2 * WIDTH), np.float32)
    if len(words.bins):
        out[:-1, :WIDTH] = model["words"][words.bins]
        count = np.diff(words.gram_begins)[:, None]
        out[:-1, WIDTH:] = np.add.reduceat(model["grams"][words.gram_bins], words.gram_begins[:-1]) / np.sqrt(count)
    return out


def summed(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The sum of the ``values`` of each of ``n`` rows."""
    out = np.zeros((n, values.shape[1]), np.float32)
    if len(rows):
        order = np.argsort(rows, kind="stable")
        first = np.flatnonzero(np.diff(rows[order], prepend=-1))
        out[rows[order][first]] = np.add.reduceat(values[order], first)
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def read(inputs: np.ndarray, windows: np.ndarray, weight: np.ndarray, steps: range, kept: list | None) -> np.ndarray:
    """The states of one recurrent layer after each word, words first."""
    state = np.zeros((len(windows), HIDDEN), np.float32)
    states = np.empty((WINDOW, len(windows), HIDDEN), np.float32)
    for t in steps:
        x, h = inputs[windows[:, t]], state @ weight
        gates = sigmoid(x[:, :2 * HIDDEN] + h[:, :2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN:] + reset * h[:, 2 * HIDDEN:])
        if kept is not None:
            kept.append((t, state, update, reset, new, h[:, 2 * HIDDEN:]))
        state = new + update * (state - new)
        states[t] = state
    return states


def forward(model: Model, words: Words, vectors: np.ndarray, rows: np.ndarray, kept: dict | None = None) -> np.ndarray:
    """The log-odds of each window in ``rows``."""
    windows = words.windows[rows]
    inputs = vectors @ model["input"] + model["input_bias"]
    notes = ([], []) if kept is not None else (None, None)
    states = np.concatenate((
        read(np.ascontiguousarray(inputs[:, :3 * HIDDEN]), windows, model["forth"], range(WINDOW), notes[0]),
        read(np.ascontiguousarray(inputs[:, 3 * HIDDEN:]), windows, model["back"], range(WINDOW - 1, -1, -1), notes[1])), axis=2)
    weight = np.where(words.filled[rows].T, states @ model["attention"], -np.inf)
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    pooled = np.einsum("tw,twh->wh", weight, states)
    if kept is not None:
        kept.update(windows=windows, notes=notes, states=states, weight=weight, pooled=pooled)
    return pooled @ model["output"] + model["bias"]


def backward(model: Model, words: Words, vectors: np.ndarray, kept: dict, slope: np.ndarray) -> Model:
    """Gradients of all weights, given that of each window's log-odds."""
    out = {k: np.zeros_like(v) for k, v in model.items()}
    states, weight, windows = kept["states"], kept["weight"], kept["windows"]
    out["output"], out["bias"] = kept["pooled"].T @ slope, slope.sum(keepdims=True)
    pooled = slope[:, None] * model["output"]
    chosen = np.einsum("wh,twh->tw", pooled, states)
    chosen = weight * (chosen - (weight * chosen).sum(0))
    out["attention"] = np.einsum("tw,twh->h", chosen, states)
    on_states = weight[:, :, None] * pooled + chosen[:, :, None] * model["attention"]
    gates = np.empty((*windows.T.shape, 6 * HIDDEN), np.float32)
    for side, (name, notes) in enumerate(zip(("forth", "back"), kept["notes"])):
        passed = np.zeros_like(notes[0][1])
        for t, before, update, reset, new, h_new in reversed(notes):
            passed = passed + on_states[t, :, side * HIDDEN:(side + 1) * HIDDEN]
            on_new = passed * (1 - update) * (1 - new ** 2)
            on_update = passed * (before - new) * update * (1 - update)
            on_reset = on_new * h_new * reset * (1 - reset)
            on_h = np.concatenate((on_update, on_reset, on_new * reset), axis=1)
            out[name] += before.T @ on_h
            gates[t, :, side * 3 * HIDDEN:(side + 1) * 3 * HIDDEN] = np.concatenate((on_update, on_reset, on_new), axis=1)
            passed = passed * update + on_h @ model[name].T
    on_inputs = summed(windows.T.ravel(), gates.reshape(-1, 6 * HIDDEN), len(vectors))
    out["input"], out["input_bias"] = vectors.T @ on_inputs, on_inputs.sum(0)
    on_vectors = (on_inputs @ model["input"].T)[:-1]
    out["words"] = summed(words.bins, on_vectors[:, :WIDTH], BINS)
    count = np.diff(words.gram_begins)
    out["grams"] = summed(words.gram_bins, np.repeat(on_vectors[:, WIDTH:] / np.sqrt(count)[:, None], count, axis=0), BINS)
    return out


def train(texts: list[str], toxic: np.ndarray, steps: int = 250, size: int = 32, rate: float = 0.02,
          seed: int = 0) -> Model:
    """A model fitted with Adam to documents and their labels.

    The chance that a document is clean is the product of the chances that its windows are.
    """
    model, draw = new_model(seed), np.random.default_rng(seed)
    mean, square = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    step = 0
    for _ in range(-(-steps * size // max(len(texts), size))):
        order = draw.permutation(len(texts))
        for rows in (order[k:k + size] for k in range(0, len(order), size)):
            words = Words(pa.array([texts[k] for k in rows], pa.string()))
            if not len(words.text):
                continue
            step, kept = step + 1, {}
            vectors = embedded(model, words)
            odds = forward(model, words, vectors, np.arange(len(words.text)), kept)
            clean = np.zeros(len(rows))
            np.add.at(clean, words.text, -np.logaddexp(0, odds))  # log of the product
            ratio = np.where(toxic[rows], -1 / np.expm1(np.clip(-clean, 1e-6, 80)), 1)
            slope = (np.clip(ratio, -50, 1)[words.text] * sigmoid(odds) / len(rows)).astype(np.float32)
            slopes = backward(model, words, vectors, kept, slope)
            norm = np.sqrt(sum(float((s ** 2).sum()) for s in slopes.values()))
            now = rate * max(0.02, 1 - step / steps)
            for k, s in slopes.items():
                s = s * min(1, 1 / max(norm, 1e-12))
                mean[k] += 0.1 * (s - mean[k])
                square[k] += 0.01 * (s ** 2 - square[k])
                model[k] = (model[k] - now * mean[k] / (1 - 0.9 ** step)
                            / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return model


def choose(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
           sample: int = SAMPLE) -> DataFrame:
    """``text`` and ``toxic`` of at most ``sample`` documents of each class, for ``learn``.

    The documents whose texts have the smallest hashes are taken, of equal texts one.  Only ids and hashes are
    joined with the labels; the texts of the chosen documents are read afterwards.
    """
    hashed = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    known = (hashed.filter("text IS NOT NULL").select("id", "hash")
             .join(labels.select(F.col(doc_id).alias("id"), F.col(label).alias("toxic")).dropna(), "id")
             .groupBy("toxic", "hash").agg(F.min("id").alias("id")))
    place = F.row_number().over(Window.partitionBy("toxic").orderBy("hash"))
    chosen = known.withColumn("place", place).filter(F.col("place") <= sample).drop("place")
    return hashed.join(F.broadcast(chosen), ["id", "hash"]).select(F.col("text").alias(text), F.col("toxic").alias(label))


def learn(labelled: DataFrame, text: str = "text", label: str = "toxic", sample: int = SAMPLE) -> Model:
    """A model learned from at most ``sample`` rows of each class, chosen by a hash of their text.

    Rows whose text or label is null are left out; without any, the model is untrained and calls nothing toxic.
    """
    rows = labelled.select(F.col(text).alias("text"), (F.col(label) == 1).alias("toxic")).dropna()
    chosen = [r for kind in (True, False) for r in
              rows.filter(F.col("toxic") == kind)
              .orderBy(F.xxhash64("text"), "text").limit(sample).collect()]
    return train([r["text"] for r in chosen], np.array([r["toxic"] for r in chosen], bool))


def score_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, that of the text's most toxic window (0 to 1), and ``predicted``, 1 from a score of 0.5.

    A text that is null or has no words scores 0.
    """

    def scorer():
        def score(texts: pa.Array) -> list:
            words = Words(texts)
            vectors, best = embedded(model, words), np.full(len(texts), -np.inf)
            for low in range(0, len(words.text), 8192):
                rows = np.arange(low, min(low + 8192, len(words.text)))
                np.maximum.at(best, words.text[rows], forward(model, words, vectors, rows))
            chance = np.where(np.isinf(best), 0, sigmoid(best))
            return [pa.array(chance, pa.float64()), pa.array((chance >= 0.5).astype(np.int32))]
        return score

    return append_columns(docs, text, [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())],
                          scorer)
