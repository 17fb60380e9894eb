"""Byte-level BPE: texts to token ids and back.

Texts are first cut into pieces: contractions, runs of letters, digits or other
marks with the blank before them, and white space.  An automaton finds the cuts.
Its transition functions form a small monoid, so whole blocks of characters are
composed side by side by table lookups.  Each distinct piece is merged once
and kept.
"""

from __future__ import annotations

import base64
import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelstats.llm.text import append_columns, slices, without

# Characters handled at a time, and the pieces remembered by a task and their longest.
BLOCK = 1 << 20
REMEMBERED, LONGEST_REMEMBERED = 500_000, 64

# Kinds of characters.  Letters that may end a contraction ('s, 're, 'll) have their own.
END, BLANK, SPACE, DIGIT, MARK, QUOTE, LETTER, S_T_M_D, R_V, E, L = range(11)
WHITE = (BLANK, SPACE)
RUN_OF = {DIGIT: "digits", MARK: "marks", QUOTE: "marks"}


def step(state: str, kind: int) -> tuple[str, bool, bool]:
    """The next state, and whether a piece begins at this character and at the one before.

    The second is known late where it depends on what follows: the last white
    character before a word is no part of the white space before it, and
    an apostrophe makes a contraction only with the right letters.
    """
    if state == "quote":
        if kind == S_T_M_D:
            return "new", False, False
        if kind in (R_V, L):
            return ("quote r" if kind == R_V else "quote l"), False, False
        state = "marks"
    if (state, kind) in (("quote r", E), ("quote l", L)):
        return "new", False, False
    late = state in ("quote r", "quote l")
    if late:
        state = "letters"
    if kind == END:
        return "new", True, late
    white = state in ("blank", "blanks", "space", "spaces")
    if kind in WHITE:
        return ("blank" if kind == BLANK else "space") + "s" * white, not white, late
    run = RUN_OF.get(kind, "letters")
    late |= state in ("blanks", "spaces")
    if state in ("blank", "blanks", run):
        return run, False, late
    return ("quote" if kind == QUOTE else run), True, late


STATES = ["new", "letters", "digits", "marks", "blank", "blanks", "space", "spaces", "quote", "quote r", "quote l"]


def transition_monoid() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every function from states to states that a run of characters can cause.

    Returns the functions as rows of states, the number of the function of
    each kind, the number of "first one, then the other", and the marks of each state
    and kind: 1 for a piece that begins here, 2 for one that begins a character earlier.
    """
    outcome = [[step(state, kind) for kind in range(11)] for state in STATES]
    of_kind = [tuple(STATES.index(row[kind][0]) for row in outcome) for kind in range(11)]
    number = {tuple(range(len(STATES))): 0}
    todo = list(number)
    while todo:
        first = todo.pop()
        for then in of_kind:
            both = tuple(then[s] for s in first)
            if both not in number:
                number[both] = len(number)
                todo.append(both)
    functions = np.array(list(number), np.uint8)
    product = np.array([[number[tuple(g[f])] for g in functions] for f in functions], np.uint8)
    marks = np.array([[here + 2 * late for _, here, late in row] for row in outcome], np.uint8)
    return functions, np.array([number[f] for f in of_kind], np.uint8), product, marks


FUNCTIONS, OF_KIND, PRODUCT, MARKS = transition_monoid()


def states_after(kinds: np.ndarray, state: int) -> np.ndarray:
    """The state after each character: a scan that composes transition functions.

    Equally long blocks are scanned side by side; then each block's own
    function gives the state in which the next one starts.
    """
    width = max(1, int(np.ceil(np.sqrt(len(kinds)))))
    steps = np.zeros(width * width, np.uint8)
    steps[:len(kinds)] = OF_KIND[kinds]
    steps = np.ascontiguousarray(steps.reshape(width, width).T)
    for k in range(1, width):
        steps[k] = PRODUCT[steps[k - 1], steps[k]]
    starts = itertools.accumulate(steps[-1, :-1].tolist(), lambda s, f: int(FUNCTIONS[f, s]), initial=state)
    return FUNCTIONS[steps, np.array(list(starts))].T.reshape(-1)[:len(kinds)]


def piece_bounds(texts: list[str], kind_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces of all texts begin, in bytes of the texts joined by one byte each, and where each text ends.

    The byte after each text counts as a piece.
    """
    joined = "\0".join([*texts, ""])
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    begins, text_ends, state, at, last = [], [], 0, 0, 0
    for first in range(0, len(joined), BLOCK):
        codes = np.frombuffer(joined[first:first + BLOCK].encode("utf-32-le"), np.uint32)
        kinds = kind_of[codes]
        here = ends[np.searchsorted(ends, first):np.searchsorted(ends, first + BLOCK)] - first
        kinds[here] = END
        size = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
        place = at + np.cumsum(size) - size
        after = states_after(kinds, state)
        marks = MARKS[np.concatenate(([state], after[:-1])), kinds]
        late = np.flatnonzero(marks & 2)
        begins += [np.concatenate(([last], place))[late], place[(marks & 1) > 0]]
        text_ends.append(place[here])
        state, last, at = int(after[-1]), place[-1], at + int(size.sum())
    return np.sort(np.concatenate(begins)), np.concatenate(text_ends)


class Pieces(dict):
    """The ids of each piece, as little-endian 32-bit integers; pieces met for the first time are merged."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        rank = self.ranks.get(piece)
        ids = np.array(merge(piece, self.ranks) if rank is None else [rank], "<u4").tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Joins neighbouring parts, the pair of the lowest rank first, of equal ones the leftmost."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    pairs: list[tuple[int, int, int, int]] = []

    def offer(a: int) -> None:
        b = end[a]
        if b < n and (rank := ranks.get(piece[a:end[b]])) is not None:
            heapq.heappush(pairs, (rank, a, b, end[b]))

    for a in range(n):
        offer(a)
    while pairs:
        _, a, b, stop = heapq.heappop(pairs)
        if end[a] == b and end[b] == stop:  # else one of the two has been joined since
            end[a], end[b] = stop, 0
            if stop < n:
                before[stop] = a
            offer(a)
            if before[a] >= 0:
                offer(before[a])
    ids, a = [], 0
    while a < n:
        ids.append(ranks[piece[a:end[a]]])
        a = end[a]
    return ids


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a rank file: a base64 token, a blank and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def character_kinds() -> np.ndarray:
    """The kind of every code point, by the Unicode tables of the tokenizer library."""
    points = np.array([c for c in range(0x110000) if not 0xD800 <= c < 0xE000], np.uint32)
    text = points.tobytes().decode("utf-32-le")
    single = {bytes([b]): b for b in range(256)}
    kinds = np.full(0x110000, MARK, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT), (r"\s+", SPACE)):
        library = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single, special_tokens={})
        found = library.decode(library.encode_ordinary(text))
        kinds[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    for letters, kind in ((" ", BLANK), ("'", QUOTE), ("stmd", S_T_M_D), ("rv", R_V), ("e", E), ("l", L)):
        kinds[[ord(c) for c in letters]] = kind
    return kinds


def packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary values: the bytes of ``values`` up to each of ``ends``, given in items."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(ends),
        [None, pa.py_buffer(np.concatenate(([0], ends)).astype(np.int64) * values.itemsize), pa.py_buffer(values)],
    ).cast(pa.binary())


def encode(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``token_ids`` and ``token_starts`` of every whole text.

    ``token_ids`` holds the ids and ``token_starts`` the byte at which each token
    begins in the text, both as little-endian unsigned 32-bit integers.  Null and
    empty texts have no tokens.  Bytes that are not UTF-8 count as U+FFFD.
    Strings of special tokens are ordinary text.  Columns already called like the new
    ones are replaced.
    """
    ranks = read_ranks(ranks_path)
    sent = docs.sparkSession.sparkContext.broadcast((ranks, character_kinds()))

    def encoder():
        ranks, kind_of = sent.value
        ids_of = Pieces(ranks)
        length = token_lengths(ranks)

        def run(texts: pa.Array) -> list:
            plain = [(t or b"").decode("utf-8", "replace") for t in texts.cast(pa.large_binary()).to_pylist()]
            begins, text_ends = piece_bounds(plain, kind_of)
            data = "\0".join([*plain, ""]).encode()
            stops = np.append(begins[1:], len(data))
            inside = np.ones(len(begins), bool)
            inside[np.searchsorted(begins, text_ends)] = False
            found = [ids_of[data[a:b]] for a, b in zip(begins[inside].tolist(), stops[inside].tolist())]
            # Tokens up to each piece, then up to each text.
            tokens = np.concatenate(([0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4)))
            ends = tokens[np.searchsorted(begins[inside], text_ends)]
            ids = np.frombuffer(b"".join(found), "<u4")
            counts = np.diff(ends, prepend=0)
            total = np.concatenate(([0], np.cumsum(length[ids], dtype=np.int64)))
            starts = total[:-1] - np.repeat(total[ends - counts], counts)
            return [counts, packed(ids, ends), packed(starts.astype("<u4"), ends)]
        return run

    return append_columns(docs, text, [
        T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType()),
        T.StructField("token_starts", T.BinaryType())], encoder)


def token_lengths(ranks: dict[bytes, int]) -> np.ndarray:
    """The number of bytes of every id."""
    length = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
    length[list(ranks.values())] = list(map(len, ranks))
    return length


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with the bytes that its ``token_ids`` stand for, as ``decoded``.

    Every token's bytes are put where ``token_starts`` says.  Null ids give
    null.  A column already called ``decoded`` is replaced.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    kept = without(encoded, ["decoded"])
    schema = T.StructType([*kept.schema.fields, T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = sent.value
        length = token_lengths(ranks)
        letters = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)
        first = np.cumsum(length) - length
        for batch in batches:
            for part in slices(batch, "token_ids"):
                packed_ids, packed_starts = part.column("token_ids"), part.column("token_starts")
                ids, starts = (np.frombuffer(b"".join(pc.fill_null(c, b"").to_pylist()), "<u4")
                               for c in (packed_ids, packed_starts))
                ends = np.cumsum(pc.fill_null(pc.binary_length(packed_ids), 0).to_numpy(zero_copy_only=False) // 4)
                total = np.concatenate(([0], np.cumsum(length[ids])))
                place = starts + np.repeat(total[np.concatenate(([0], ends[:-1]))], np.diff(ends, prepend=0))
                out = np.empty(total[-1], np.uint8)
                for at in range(0, len(ids), BLOCK):
                    some, begin = ids[at:at + BLOCK], place[at:at + BLOCK]
                    bytes_at = np.arange(begin[0], begin[-1] + length[some[-1]])
                    out[bytes_at] = letters[np.repeat(first[some] - begin, length[some]) + bytes_at]
                decoded = pc.if_else(pc.is_valid(packed_ids), packed(out, total[ends]), pa.scalar(None, pa.binary()))
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=schema.names)

    return kept.mapInArrow(run, schema)
