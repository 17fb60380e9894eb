"""Repairing the roles of conversations at minimum cost, and rendering them.

A legal conversation may open with a system turn, then alternates between user
and assistant, and ends with the assistant.  Dynamic programming over the
automaton of legal turns finds the cheapest way to make a conversation legal:
turns are merged with the one before, given another role, or preceded by empty
turns.  No text is dropped.

The best costs from every state to every state form a small matrix, and those
of consecutive parts multiply (with minimum and sum).  So a conversation of any
length is solved in parts of bounded size, each in a task of its own.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.text import quoted

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)  # the role of the turn before
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, NAME, INSERT = 2, 3, 1, 4  # costs; NAME is that of a role for a turn without a known one
PART_TURNS = 1000


def inserted(state: int, goal: int) -> list[int] | None:
    """The fewest empty turns after ``state`` that let a turn of role ``goal`` follow."""
    paths = [[state]]
    while paths:
        path = paths.pop(0)
        if goal in FOLLOWS[path[-1]]:
            return path[1:]
        paths += [[*path, role] for role in FOLLOWS[path[-1]] if role not in path[1:]]
    return None


def step(state: int, role: int | None, goal: int) -> tuple[float, list[int] | None]:
    """The least cost of a turn of ``role`` leading from ``state`` to ``goal``, and the empty turns before it.

    None instead of a list means that the turn joins the one before.
    """
    label = 0 if role == goal else NAME if role is None else RELABEL
    ways = [(MERGE + label, None)] if state == goal else []
    before = inserted(state, goal)
    if before is not None:
        ways.append((INSERT * len(before) + label, before))
    return min(ways, key=lambda w: w[0], default=(np.inf, None))


STEPS = {role: [[step(s, role, g) if g != START else (np.inf, None) for g in range(4)] for s in range(4)]
         for role in (None, SYSTEM, USER, ASSISTANT)}
COSTS = {role: np.array([[way[0] for way in row] for row in steps]) for role, steps in STEPS.items()}
# What closes a conversation after each state: empty turns up to one of the assistant's.
CLOSING = {START: [], SYSTEM: [USER, ASSISTANT], USER: [ASSISTANT], ASSISTANT: []}
CLOSE = np.array([INSERT * len(CLOSING[s]) for s in range(4)], float)


def role_of(name: str | None) -> int | None:
    name = (name or "").strip().lower()
    return ROLES.index(name) + 1 if name in ROLES else None


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[:, :, None] + b).min(1)


NOTHING = np.where(np.eye(4), 0, np.inf)


def states_through(matrices: list[np.ndarray], start: int, end: int | None) -> list[int]:
    """The states between the matrices on the cheapest way from ``start`` to ``end``, or to any with its closing."""
    best = [np.where(np.arange(4) == start, 0, np.inf)]
    for matrix in matrices:
        best.append((best[-1][:, None] + matrix).min(0))
    states = [int((best[-1] + CLOSE).argmin()) if end is None else end]
    for matrix, before in zip(reversed(matrices), reversed(best[:-1])):
        states.append(int((before + matrix[:, states[-1]]).argmin()))
    return states[::-1]


def plain(text: str | None) -> str:
    """The text, unable to pass for a turn's mark."""
    return (text or "").replace("<|", "< |")


def opened(role: int, state: int) -> str:
    return ("" if state == START else "<|end|>\n") + f"<|{ROLES[role - 1]}|>\n"


def render(turns: list[tuple[str | None, str | None]], start: int, end: int | None) -> tuple[str, int, int]:
    """The rendered turns, their cost, and the number of turns opened.

    With ``end`` given, more parts follow and the last turn stays open.
    """
    roles = [role_of(role) for role, _ in turns]
    states = states_through([COSTS[r] for r in roles], start, end)
    out, cost, count = [], 0.0, 0
    for (_, text), role, state, goal in zip(turns, roles, states, states[1:]):
        price, before = STEPS[role][state][goal]
        cost += price
        if before is None:
            out.append("\n" + plain(text) if text else "")
            continue
        for empty in [*before, goal]:
            out.append(opened(empty, state))
            state, count = empty, count + 1
        out.append(plain(text))
    if end is None:
        state = states[-1]
        for empty in CLOSING[state]:
            out.append(opened(empty, state))
            state, cost, count = empty, cost + INSERT, count + 1
        out.append("<|end|>\n")
    return "".join(out), int(cost), count


def by_part(rows: DataFrame, make: Callable[[list[dict]], list], schema: str) -> DataFrame:
    """One row made of the turns of each part, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (row for batch in batches for row in batch.to_pylist())
        made = ([key[0], key[1], *make(list(own))] for key, own in itertools.groupby(turns, lambda r: (r["conv"], r["part"])))
        while block := list(itertools.islice(made, 256)):
            yield pa.RecordBatch.from_arrays([pa.array(c) if any(v is not None for v in c) else pa.array(c, pa.int64())
                                              for c in zip(*block)], names=names)

    names = [field.split()[0] for field in schema.split(", ")]
    return (rows.repartition("conv", "part").sortWithinPartitions("conv", "part", "turn", "role", "text")
            .mapInArrow(run, schema))


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
           part_turns: int = PART_TURNS) -> DataFrame:
    """The repaired conversations: ``conversation``, ``part``, ``rendered``, ``cost`` and ``n_turns``.

    A conversation has one row for each ``part_turns`` turn numbers; its texts
    joined by ``part`` are the whole.  Unknown and null roles get the cheapest
    role, null texts are empty, and turns without a number come first.
    Repeated turns are merged like any others.  Rows without a conversation id
    form one conversation.
    """
    number = F.coalesce(F.floor(F.col(quoted(turn)) / part_turns).cast("long"), F.lit(-1).cast("long"))
    rows = turns.select(F.col(quoted(conversation)).alias("conv"), number.alias("part"), F.col(quoted(turn)).alias("turn"),
                        F.col(quoted(role)).alias("role"), F.col(quoted(text)).alias("text"))
    kind = rows.schema["conv"].dataType.simpleString()

    def cost(own: list[dict]) -> list:
        matrix = NOTHING
        for row in own:
            matrix = product(matrix, COSTS[role_of(row["role"])])
        return [matrix.ravel().tolist()]

    # Only conversations of several parts need the states between these.
    parts = rows.select("conv", "part").distinct().groupBy("conv").agg(F.count("*").alias("parts"))
    rows = rows.join(parts.withColumnRenamed("conv", "_conv"), F.col("conv").eqNullSafe(F.col("_conv"))).drop("_conv")
    long = by_part(rows.filter("parts > 1").withColumn("text", F.lit(None).cast("string")), cost,
                   f"conv {kind}, part long, costs array<double>")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for row in batch.to_pylist():
                states = states_through([np.array(p["costs"]).reshape(4, 4) for p in row["parts"]], START, None)
                last = len(states) - 2
                made += [(row["conv"], p["part"], states[k], None if k == last else states[k + 1])
                         for k, p in enumerate(row["parts"])]
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), (
                    batch.schema.field("conv").type, pa.int64(), pa.int32(), pa.int32()))],
                    names=["_conv", "_part", "start", "end"])

    joints = (long.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("part", "costs"))).alias("parts"))
              .mapInArrow(meet, f"_conv {kind}, _part long, start int, end int"))
    rows = rows.join(joints, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part")), "left")
    make = lambda own: list(render([(r["role"], r["text"]) for r in own], own[0]["start"] or START, own[0]["end"]))
    return (by_part(rows.drop("_conv", "_part", "parts"), make,
                    f"conv {kind}, part long, rendered string, cost long, n_turns long")
            .withColumnRenamed("conv", conversation))
