"""Document likelihood under a language model over subword lattices.

The pieces of an existing subword vocabulary span a lattice over each word.
Their scores weight every way to cut the word into pieces, and a forward
recursion in log space sums over all of them.  The pieces' weights start from
the vocabulary's scores and are adapted to the corpus; words that the corpus
holds are edges of the lattice too, weighted by discounted counts.  Documents
are mostly written in one language, so each group of documents (by language)
has word weights of its own and a document's probability sums over the groups.

The commonest words go to every task as one small table.  Only the other words
of a document are joined with the counts of the whole corpus.
"""

from __future__ import annotations

import copy
import itertools
import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.text import checkpointed, mixed, quoted, slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
END = ""  # stands for the end of a document among the words
WORD_START = "▁"
CODE_POINTS = 0x110000
# Words in the table that all tasks get, and groups with word weights of their own; the rest share the common weights.
COMMON, GROUPS = 1 << 17, 12
DISCOUNT = 0.75
# Hashes of pieces are looked up by their first 20 bits before they are searched for.
FIRST_BITS = np.uint64(44)
# How much a group trusts its own lattice for words it doesn't hold; the rest goes to the words of the whole corpus.
OWN = 0.8


@dataclass
class Edges:
    """The lattices of some words: one edge for each piece in a word, by its end and then by word."""

    word: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    length: np.ndarray  # of each word, with its start

    def by_end(self) -> Iterator[tuple[int, slice]]:
        """Each place, and the edges that end there."""
        cuts = np.searchsorted(self.end, np.arange(1, self.length.max() + 2))
        return ((k, slice(low, high)) for k, (low, high) in enumerate(itertools.pairwise(cuts), 1))

    def of(self, chosen: np.ndarray) -> Edges:
        """Those of the ``chosen`` words alone."""
        own = chosen[self.word]
        return Edges((np.cumsum(chosen) - 1)[self.word[own]], self.begin[own], self.end[own], self.piece[own], self.length[chosen])


class Pieces:
    """Subword pieces and their log weights in each group, one row for each.

    The last two weights are those of an unknown character and of the end of a word.
    """

    def __init__(self, pieces: list[str], weights: np.ndarray, groups: int):
        self.longest = max(map(len, pieces), default=1)
        hashed = np.array([self.hashes(np.frombuffer(p.encode("utf-32-le"), np.uint32), len(p))[-1][0] for p in pieces], np.uint64)
        self.known, first = np.unique(hashed, return_index=True)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.known >> FIRST_BITS] = True
        self.weights = np.tile(np.concatenate((weights[first], weights[-2:])).astype(np.float32), (groups, 1))

    def adapted(self, used: np.ndarray) -> Pieces:
        """The same pieces with weights by how often each is used."""
        out = copy.copy(self)
        out.weights = np.log(used / used.sum(1, keepdims=True)).astype(np.float32)
        return out

    @staticmethod
    def hashes(codes: np.ndarray, longest: int) -> list[np.ndarray]:
        """For each length, hashes of the strings of that length from every place."""
        out, now = [], np.zeros(len(codes), np.uint64)
        padded = np.concatenate((codes, np.zeros(longest, np.uint32))).astype(np.uint64)
        for n in range(longest):
            now = mixed(now + padded[n:n + len(codes)] + np.uint64(1))
            out.append(now)
        return out

    def lattice(self, words: list[str]) -> Edges:
        """All pieces in each word, and unknown characters."""
        length = np.array([len(w) + 1 for w in words])
        codes = np.frombuffer("".join(WORD_START + w for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
        begins = np.cumsum(length) - length
        word, place = np.repeat(np.arange(len(words)), length), np.arange(len(codes)) - np.repeat(begins, length)
        parts = []
        for n, hashed in enumerate(self.hashes(codes, self.longest), 1):
            # Most strings are no piece, which their first bits tell already.
            inside = np.flatnonzero((place + n <= length[word]) & (self.seen[hashed >> FIRST_BITS] | (n == 1)))
            at = np.minimum(np.searchsorted(self.known, hashed[inside]), len(self.known) - 1)
            found = self.known[at] == hashed[inside]
            if n == 1:
                at, found = np.where(found, at, len(self.known)), np.full(len(at), True)
            inside = inside[found]
            parts.append((word[inside], place[inside], place[inside] + n, at[found]))
        word, begin, end, piece = map(np.concatenate, zip(*parts))
        order = np.argsort(end * len(words) + word, kind="stable")
        return Edges(word[order], begin[order], end[order], piece[order], length)

    def batches(self, words: list[str]) -> Iterator[tuple[np.ndarray, Edges]]:
        """Words of like length together, with their lattices."""
        order = np.argsort([len(w) for w in words], kind="stable")
        low = 0
        while low < len(order):
            most = max(1, 2_000_000 // ((len(words[order[low]]) + 4) * self.longest))
            high = min(low + most, len(order))
            while high - low > 1 and len(words[order[high - 1]]) > 1.5 * len(words[order[low]]) + 4:
                high = low + (high - low) // 2
            yield order[low:high], self.lattice([words[k] for k in order[low:high]])
            low = high

    def forward(self, lattice: Edges, groups: slice) -> tuple[np.ndarray, np.ndarray]:
        """The log weight of each piece, and of all ways to each place of each word, in each of ``groups``."""
        weights = self.weights[groups].T.copy()
        weights[len(self.known)] -= np.float32(np.log(CODE_POINTS))
        sums = np.full((lattice.length.max() + 1, len(lattice.length), weights.shape[1]), -np.inf)
        sums[0] = 0
        for end, own in lattice.by_end():
            word = lattice.word[own]
            ways = sums[lattice.begin[own], word] + weights[lattice.piece[own]]
            new = np.ones(len(word), bool)
            np.not_equal(word[1:], word[:-1], out=new[1:])
            first = np.flatnonzero(new)
            top = np.maximum.reduceat(ways, first)
            top[np.isinf(top)] = 0
            ways -= top[np.cumsum(new) - 1]
            with np.errstate(divide="ignore"):
                sums[end, word[first]] = np.log(np.add.reduceat(np.exp(ways), first)) + top
        return weights, sums

    def log_chance(self, words: list[str]) -> np.ndarray:
        """The log probability of each word in each group, over all its segmentations."""
        out = np.zeros((len(words), len(self.weights)))
        for rows, lattice in self.batches(words):
            sums = self.forward(lattice, slice(None))[1]
            out[rows] = sums[lattice.length, np.arange(len(rows))] + self.weights[:, -1]
        return out

    def expected(self, words: list[str], held: np.ndarray) -> np.ndarray:
        """How often each piece is used in the words that each group holds, by the posterior over segmentations."""
        out = np.zeros(self.weights.shape)
        for rows, lattice in self.batches(words):
            for group in range(len(out)):
                own = held[rows, group]
                if own.any():
                    out[group] += self.used(lattice.of(own), group)
                    out[group, -1] += own.sum()
        return out

    def used(self, lattice: Edges, group: int) -> np.ndarray:
        weights, sums = (a[..., 0] for a in self.forward(lattice, slice(group, group + 1)))
        own = np.arange(len(lattice.length))
        onward, share = np.full(sums.shape, -np.inf), np.zeros(len(lattice.word))
        onward[lattice.length, own] = -sums[lattice.length, own]
        for end, edges in reversed(list(lattice.by_end())):
            word, begin = lattice.word[edges], lattice.begin[edges]
            through = weights[lattice.piece[edges]] + onward[end, word]
            share[edges] = np.exp(through + sums[begin, word])
            # No two edges of a word share both ends.
            onward[begin, word] = np.logaddexp(onward[begin, word], through)
        return np.bincount(lattice.piece, share, self.weights.shape[1])


def vocabulary(path: str) -> tuple[list[str], np.ndarray]:
    """The pieces of a SentencePiece model, and log weights from its scores.

    Scores that are ranks (0, -1, -2, ...) become the weights that Zipf's law gives those ranks.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [k for k in range(model.get_piece_size())
           if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
    score = np.array([model.get_score(k) for k in ids])
    if (score == np.round(score)).all():
        score = -np.log(2.7 + score.max() - score)
    weights = np.concatenate((score - np.log(np.exp(score).sum()) - 0.4, [-9.0, -1.1]))
    return [model.id_to_piece(k).lower() for k in ids], weights


def tokens(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER)) if text else []


def count_words(docs: DataFrame, text: str, group: str, groups: list[str]) -> DataFrame:
    """``word``, and ``n``: its count in all documents, then in those of each group.  Ends of documents count as words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str | None, Counter] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for name, own in found.items():
                place = groups.index(name) + 1 if name in groups else 0
                yield pa.RecordBatch.from_arrays([pa.array(own.keys(), pa.string()), pa.array([place] * len(own), pa.int32()),
                                                  pa.array(own.values(), pa.int64())], names=["word", "place", "n"])
            found.clear()

        for batch in batches:
            for part in slices(batch, "text"):
                for value, name in zip(part.column("text").to_pylist(), part.column("group").to_pylist()):
                    own = found.setdefault(name if name in groups else None, Counter())
                    own.update(tokens(value))
                    own[END] += 1
                if sum(map(len, found.values())) > 500_000:
                    yield from rows()
        yield from rows()

    rows = docs.select(F.col(quoted(text)).alias("text"), F.col(quoted(group)).alias("group"))
    own = [F.sum(F.when(F.col("place") == k + 1, F.col("n")).otherwise(0)) for k in range(len(groups))]
    return (rows.mapInArrow(count, "word string, place int, n long").groupBy("word")
            .agg(F.array(F.sum("n"), *own).alias("n")))


class Model:
    """Word weights of all groups: discounted counts, backed by those of the corpus and by the lattice."""

    def __init__(self, pieces: Pieces, totals: np.ndarray, kinds: np.ndarray, shares: np.ndarray):
        self.pieces, self.totals, self.kinds, self.shares = pieces, totals, kinds, shares

    def weights(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """For each word, the base's log10 probability and the log probability in each group."""
        n, kinds = np.maximum(self.totals, 1), self.kinds
        # In log space throughout, as the chance of a long word is too small for a float.
        lattice = self.pieces.log_chance(words)
        rest = np.log(np.where(kinds > 0, DISCOUNT * kinds / n, 1))
        with np.errstate(divide="ignore"):
            held = np.log(np.maximum(counts - DISCOUNT, 0) / n)
        common = np.logaddexp(held[:, 0], rest[0] + lattice[:, 0])
        chance = np.logaddexp(held, rest + np.logaddexp(np.log(OWN) + lattice, np.log(1 - OWN) + common[:, None]))
        chance[:, 0] = common
        base = np.log10((counts[:, 0] + 0.5) / (self.totals[0] + 0.5 * (kinds[0] + 1)))
        return np.column_stack((base, chance))


def learn(docs: DataFrame, vocabulary_path: str, text: str = "text", group: str = "lang",
          rounds: int = 1) -> tuple[Model, DataFrame]:
    """The model, and the counts of all words of ``docs``."""
    names = [r[0] for r in docs.select(F.col(quoted(group)).cast("string").alias("g")).dropna().groupBy("g").count()
             .orderBy(F.desc("count"), "g").limit(GROUPS).collect()]
    counts = checkpointed(count_words(docs, text, group, names))
    k = range(len(names) + 1)
    stats = counts.agg(*[F.coalesce(F.sum(F.col("n")[i]), F.lit(0)) for i in k],
                       *[F.count(F.when(F.col("n")[i] > 0, 1)) for i in k]).first()
    ends = counts.filter(F.col("word") == END).first()
    shares = np.array(ends["n"] if ends else [1] * len(k), float) + 0.5
    shares[0] = 0.01 * shares[0] + max(0.0, 2 * shares[0] - shares.sum())
    pieces, weights = vocabulary(vocabulary_path)
    model = Pieces(pieces, weights, len(k))
    for _ in range(rounds):
        sent = model

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(sent.weights.shape)
            for batch in batches:
                if batch.num_rows:
                    held = batch.column("n").flatten().to_numpy().reshape(-1, len(total)) > 0
                    total += sent.expected(batch.column("word").to_pylist(), held)
            group, piece = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(piece), pa.array(total[group, piece])],
                                             names=["group", "piece", "n"])

        # What the lattice has to explain are rare words, so every different word counts alike.
        found = (counts.filter(F.col("word") != END).mapInArrow(expect, "group long, piece long, n double")
                 .groupBy("group", "piece").agg(F.sum("n").alias("n")).toArrow())
        used = np.zeros(model.weights.shape)
        used[found.column("group").to_numpy(), found.column("piece").to_numpy()] = found.column("n").to_numpy()
        # The weights so far count as much as a thousandth of the words, and at least as 100 pieces.
        model = model.adapted(used + np.exp(model.weights) * np.maximum(100.0, 0.001 * used.sum(1, keepdims=True)))
    return Model(model, np.array(stats[:len(k)], float), np.array(stats[len(k):], float), shares / shares.sum()), counts


def score_documents(docs: DataFrame, model: Model, counts: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` (less its text) with ``n_tokens``, ``n_known``, ``base_score`` and ``score``, log10 probabilities.

    The end of a document is a token; a null text has only that.  The base is a smoothed word unigram.
    """
    spark, n = docs.sparkSession, len(model.totals)
    common = counts.orderBy(F.desc(F.col("n")[0]), "word").limit(COMMON).toArrow()
    words = common.column("word").to_pylist()
    table = np.array(common.column("n").to_pylist(), float).reshape(-1, n)
    weights = model.weights(words, table)
    if END in words:  # no lattice spells the end
        weights[words.index(END), 1:] = np.log(np.maximum(table[words.index(END)], 0.5) / np.maximum(model.totals, 1))
    sent = spark.sparkContext.broadcast((words, weights))
    kept = [c for c in docs.columns if c.lower() not in {text.lower(), "n_tokens", "n_known", "base_score", "score"}]
    rows = docs.select(F.struct(*map(quoted, kept)).alias("row"), F.xxhash64(*map(quoted, docs.columns)).alias("key"),
                       F.col(quoted(text)).alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, key long, n_tokens long, known long, sums array<double>, rare array<string>"

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {w: k for k, w in enumerate(sent.value[0])}
        table = np.vstack((sent.value[1], np.zeros(n + 1)))
        for batch in batches:
            for part in slices(batch, "text"):
                found = [[*tokens(t), END] for t in part.column("text").to_pylist()]
                at = [np.array([place.get(w, -1) for w in own]) for own in found]
                rare = [[own[k] for k in np.flatnonzero(a < 0)] for own, a in zip(found, at)]
                yield pa.RecordBatch.from_arrays([
                    part.column("row"), part.column("key"), pa.array([len(a) for a in at], pa.int64()),
                    pa.array([int((a >= 0).sum()) for a in at], pa.int64()),
                    pa.array([table[a].sum(0) for a in at], pa.list_(pa.float64())), pa.array(rare, pa.list_(pa.string()))],
                    names=["row", "key", "n_tokens", "known", "sums", "rare"])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            word = batch.column("word").dictionary_encode()
            at = word.indices.to_numpy()
            own = np.zeros((len(word.dictionary), n))
            held = np.flatnonzero(batch.column("n").is_valid())
            if len(held):
                own[at[held]] = np.array(batch.column("n").take(pa.array(held)).to_pylist(), float)
            made = model.weights(word.dictionary.to_pylist(), own)[at] * batch.column("times").to_numpy()[:, None]
            known = np.where(own[at, 0] > 0, batch.column("times").to_numpy(), 0)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(known), *map(pa.array, made.T.copy())],
                                             names=["key", "known", *[f"s{k}" for k in range(n + 1)]])

    first = checkpointed(rows.mapInArrow(look_up, schema))
    rare = (first.select("key", "rare").dropDuplicates(["key"]).select("key", F.explode("rare").alias("word"))
            .groupBy("key", "word").agg(F.count("*").alias("times")).join(counts, "word", "left")
            .mapInArrow(weigh, "key long, known long, " + ", ".join(f"s{k} double" for k in range(n + 1)))
            .groupBy("key").agg(F.sum("known").alias("more"), *[F.sum(f"s{k}").alias(f"s{k}") for k in range(n + 1)]))
    total = [F.col("sums")[k] + F.coalesce(f"s{k}", F.lit(0.0)) for k in range(n + 1)]
    parts = [t + float(np.log(s)) for t, s in zip(total[1:], model.shares)]
    top = F.greatest(*parts) if n > 1 else parts[0]
    chance = (top + F.log(sum((F.exp(p - top) for p in parts), F.lit(0.0)))) / float(np.log(10))
    return first.join(rare, "key", "left").select(
        "row.*", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        total[0].alias("base_score"), chance.alias("score"))


def default_vocabulary() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def learn_and_score(spark: SparkSession, docs: DataFrame, held_out: str, vocabulary_path: str | None = None) -> DataFrame:
    """All of ``docs`` scored by a model of those not ``held_out``, with ``train_tokens``."""
    model, counts = learn(docs.filter(~F.col(held_out)), vocabulary_path or default_vocabulary())
    return score_documents(docs.drop("lang"), model, counts).withColumn("train_tokens", F.lit(int(model.totals[0])))
