"""Cheapest repair of conversations whose turns are missing, repeated, cut off or under the wrong role.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn. Four
states describe how far one has got: nothing yet, after the system turn, after a user, after an
assistant. Each turn can be kept, given another role or deleted, and empty turns can be inserted before
it; every such edit leads from state to state at a price. The cheapest edits are found by halving:
costs run forward from the start and backward from the end, one number per state, and meet in the
middle; the best crossing state splits the task into two smaller ones. Only the states at the
crossings are ever kept, never a table over all turns.

The same halving works on stretches of a conversation as on turns. Long conversations are cut into
stretches that tasks price side by side, from every state to every other; where the cheapest way
crosses from one to the next is settled on these prices alone, and the stretches are then repaired apart.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir

#: Turn numbers of one stretch of a conversation.
STRETCH_TURNS = 512

ROLES = "sua"  # initials of the roles that a conversation may have
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that each role leads to.
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The state after the one user or assistant turn that may come next.
FILLED = (USER, USER, ASSISTANT, USER)
#: Insertions that complete a conversation which ends in a state.
CLOSING = (0, 2, 1, 0)

#: Ways[p][q] is (cost, order) of the best way from state p to state q, or None; order ranks ways from the same p.
Ways = tuple[tuple[tuple[int, object] | None, ...], ...]
#: Per state (cost, rank) of the best way to it; ranks follow the audits in ASCII order.
Front = tuple[tuple[int, int] | None, ...]


@lru_cache(maxsize=None)
def turn_ways(code: int) -> Ways:
    """Edits of one turn by its code (role and fault): insertions before it (I), then keep, rerole or delete it."""
    role, fault = (ROLES + "?")[code // 4], code % 4
    ways: list[list] = [[None] * 4 for _ in range(4)]
    for start in range(4):
        state = start
        for inserted in range(4):
            edits = [("D", state, DELETE_COST)]
            if fault in (SOUND, TRUNCATED):
                cut = TRUNCATED_COST if fault == TRUNCATED else 0
                edits.append(("R", FILLED[state], REROLE_COST + cut))
                if role in NEXT[state]:
                    edits.append(("K", NEXT[state][role], cut))
            for letter, end, cost in edits:
                way = (cost + INSERT_COST * inserted, "I" * inserted + letter)
                ways[start][end] = min(way, ways[start][end] or way)
            state = FILLED[state]
    return tuple(map(tuple, ways))


@lru_cache(maxsize=100_000)
def _forward(front: Front, ways: Ways) -> tuple[int, Front]:
    """(cost added to all states, their costs and ranks after one more item).

    Audits to one point of a conversation end in the edit of the same turn, so none begins another:
    where two differ, the state they come from or the ways out of it decide, whatever follows.
    """
    best: list = []
    for end in range(4):
        to_end = [(at[0] + out[end][0], at[1], out[end][1]) for at, out in zip(front, ways) if at and out[end]]
        best.append(min(to_end, default=None))
    order = sorted((way[1:], end) for end, way in enumerate(best) if way)
    rank = {end: i for i, (_, end) in enumerate(order)}
    least = min(way[0] for way in best if way)
    return least, tuple(way and (way[0] - least, rank[end]) for end, way in enumerate(best))


@lru_cache(maxsize=100_000)
def _backward(costs: tuple[int | None, ...], ways: Ways) -> tuple[int | None, ...]:
    """Cost from each state before an item to the end, less a constant."""
    out = [min((way[0] + cost for way, cost in zip(row, costs) if way and cost is not None), default=None) for row in ways]
    least = min(cost for cost in out if cost is not None)
    return tuple(cost if cost is None else cost - least for cost in out)


def _only(state: int, value: object) -> tuple:
    return tuple(value if s == state else None for s in range(4))


def advance(items: Iterable[Ways], start: int) -> tuple[int, Front]:
    """Cost and rank of the best way from ``start`` to every state after all items; costs are over the first number."""
    total, front = 0, _only(start, (0, 0))
    for ways in items:
        more, front = _forward(front, ways)
        total += more
    return total, front


def crossings(items: list[Ways], start: int, end: int) -> list[int]:
    """States before, between and after ``items`` on the cheapest way, of equals the one with the least audit."""
    states = [start] * len(items) + [end]
    open_ = [(0, len(items))]
    while open_:
        a, b = open_.pop()
        if b - a < 2:
            continue
        middle = (a + b) // 2
        _, front = advance(items[a:middle], states[a])
        costs = _only(states[b], 0)
        for i in range(b - 1, middle - 1, -1):
            costs = _backward(costs, items[i])
        states[middle] = min((at[0] + cost, at[1], s) for s, (at, cost) in enumerate(zip(front, costs)) if at and cost is not None)[2]
        open_ += (a, middle), (middle, b)
    return states


@lru_cache(maxsize=100_000)
def edit_turns(codes: bytes, start: int, end: int) -> str:
    """Initials of the cheapest edits of a stretch of turns, entered in one state and left in another."""
    items = [turn_ways(c) for c in codes]
    states = crossings(items, start, end)
    return "".join(ways[p][q][1] for ways, p, q in zip(items, states, states[1:]))


@lru_cache(maxsize=100_000)
def stretch_ways(codes: bytes) -> list[int | None]:
    """Cost and rank from every state to every other over a stretch, as 32 numbers in a row."""
    flat: list[int | None] = []
    for start in range(4):
        total, front = advance(map(turn_ways, codes), start)
        for at in front:
            flat += (total + at[0], at[1]) if at else (None, None)
    return flat


def settle(stretches: list[Ways]) -> tuple[int, list[int]]:
    """Cost of a whole conversation and the states where its stretches meet."""
    total, front = advance(stretches, START)
    cost, _, end = min((at[0] + INSERT_COST * CLOSING[s], at[1], s) for s, at in enumerate(front) if at)
    return total + cost, crossings(stretches, START, end)


def repaired_turns(edits: str, turns: Iterator[tuple[str, str]], state: int) -> Iterator[tuple[str, str]]:
    """Apply edits to the turns (role, text) of a stretch entered in ``state``; inserted turns have no text."""
    names = {USER: "user", ASSISTANT: "assistant"}
    for edit in edits:
        role, text = next(turns) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit == "K":
            state = NEXT[state][role[0]]
        else:
            state = FILLED[state]
            role = names[state]
        yield role, text


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _in_runs(rows: DataFrame, keys: list[str], order: list[str], run, schema: str) -> DataFrame:
    """Give ``run`` every group of rows with equal ``keys`` in order, as a stream that is never held whole."""
    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], f.type) for i, f in enumerate(fields)], schema=fields)

        for key, group in groupby(_rows(batches), itemgetter(*range(len(keys)))):
            out += run(key, group)
            if len(out) >= 5000:
                yield batch()
                out = []
        yield batch()

    fields = rows.sparkSession.createDataFrame([], schema).toArrow().schema
    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(each, schema)


def _described(rows: DataFrame) -> DataFrame:
    """``rows`` with their stretch, code (role and fault without copies) and a hash of role and text."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    last = F.substring(F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", ""), -1, 1)
    fault: Column = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    return rows.select("conv_id", F.coalesce(F.floor(F.col("turn") / STRETCH_TURNS), F.lit(-2**62)).alias("stretch"), "turn",
                       F.xxhash64("role", "text").alias("same"), (role * 4 + fault).alias("code"), "role", "text")


def _coded_stretches(turns: DataFrame) -> DataFrame:
    """One row per stretch: its turn codes, the prices between all states, and what an adjacent stretch needs."""
    short = turns.select("conv_id", "stretch", "turn", "same", "code")
    placed = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    first = short.groupBy("conv_id", "same").agg(F.min(placed).alias("first"), F.count(F.lit(1)).alias("n"))
    copies = first.where("n > 1").select("conv_id", "same", "first")
    # A copy at a later turn shows here; copies within a turn follow each other in the stream below.
    marked = short.join(copies, ["conv_id", "same"], "left").select(
        "conv_id", "stretch", "turn", "same", "code", F.coalesce(placed > F.col("first"), F.lit(False)).alias("later"))

    def code(key: tuple, group: Iterator[tuple]) -> Iterator[tuple]:
        codes, before = bytearray(), None
        for _, _, turn, same, value, later in group:
            if (later or (turn, same) == before) and value % 4 != BLANK:
                value = value - value % 4 + DUPLICATE
            codes.append(value)
            before = turn, same
        yield *key, bytes(codes), stretch_ways(bytes(codes))

    return _in_runs(marked, ["conv_id", "stretch"], ["turn", "same"], code,
                    "conv_id long, stretch long, codes binary, ways array<long>")


def _illegal(codes: bytes) -> int:
    """Neighbouring turns that are not system-user, user-assistant or assistant-user."""
    return sum((a // 4, b // 4) not in ((0, 1), (1, 2), (2, 1)) for a, b in zip(codes, codes[1:]))


def _settled(stretches: DataFrame) -> DataFrame:
    """Per stretch of a conversation the states it is entered and left in, and the conversation's cost."""
    def run(key: int, group: Iterator[tuple]) -> Iterator[tuple]:
        names, ways = [], []
        for _, stretch, flat in group:
            pairs = [None if c is None else (c, r) for c, r in zip(flat[::2], flat[1::2])]
            names.append(stretch)
            ways.append(tuple(tuple(pairs[i:i + 4]) for i in range(0, 16, 4)))
        cost, states = settle(ways)
        for i, stretch in enumerate(names):
            last = i == len(names) - 1
            yield key, stretch, states[i], states[i + 1], CLOSING[states[-1]] if last else 0, cost if last else 0

    return _in_runs(stretches.select("conv_id", "stretch", "ways"), ["conv_id"], ["stretch"], run,
                    "conv_id long, stretch long, enter int, leave int, closing int, cost long")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Find the faults of every conversation in ``rows`` (``conv_id``, ``turn``, ``role``, ``text``) and repair it.

    Rows are taken by ``turn``, null first, those of one turn in an order fixed by their content. A row's
    first fault counts: ``blank`` text, ``duplicate`` of an earlier row's role and text, ``truncated``
    (no full stop, exclamation or question mark at the end). A null role or text is a single space.

    Returns per ``conv_id`` the number of missing turn numbers (``gaps``), the faults, ``illegal``
    neighbours, the ``cost`` of the cheapest repair, its ``audit`` (K keep, R other role, D delete, I
    insert) and ``repaired_sha256`` of the lines ``role:text`` of the repaired conversation.
    """
    spark = rows.sparkSession
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    turns = _described(rows)
    path = f"{shared_dir(spark)}/stretches-{uuid.uuid4().hex}"
    _coded_stretches(turns).write.parquet(path)
    stretches = spark.read.parquet(path)

    def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_rows([batch]))
            edits = [edit_turns(codes, enter, leave) + "I" * closing for _, _, codes, enter, leave, closing, _ in rows]
            codes = [r[2] for r in rows]
            yield pa.record_batch({
                "conv_id": batch.column(0), "stretch": batch.column(1), "edits": pa.array(edits, pa.string()),
                "enter": batch.column(3), "cost": batch.column(6),
                **{name: pa.array([sum(c % 4 == fault for c in code) for code in codes], pa.int64())
                   for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))},
                "illegal": pa.array(map(_illegal, codes), pa.int64()),
                "first": pa.array([c[0] // 4 for c in codes], pa.int32()), "last": pa.array([c[-1] // 4 for c in codes], pa.int32())})

    edited = stretches.join(_settled(stretches), ["conv_id", "stretch"]).select(
        "conv_id", "stretch", "codes", "enter", "leave", "closing", "cost").mapInArrow(
        edit, "conv_id long, stretch long, edits string, enter int, cost long, blank long, duplicate long, truncated long, "
              "illegal long, first int, last int")

    def write_out(conv_id: int, group: Iterator[tuple]) -> Iterator[tuple]:
        digest, audit, line_end, last = hashlib.sha256(), [], b"", None
        sums = [0] * 5
        for _, stretch in groupby(group, itemgetter(1)):
            *_, edits, enter, cost, blank, duplicate, truncated, illegal, first, end = next(stretch)
            numbers = cost, blank, duplicate, truncated, illegal
            sums = [a + b for a, b in zip(sums, numbers)]
            sums[4] += last is not None and (last, first) not in ((0, 1), (1, 2), (2, 1))
            last = end
            audit.append(edits)
            for role, text in repaired_turns(edits, ((r[4], r[5]) for r in stretch), enter):
                digest.update(line_end + f"{role}:{text}".encode())
                line_end = b"\n"
        yield conv_id, *sums, "".join(audit), digest.hexdigest()

    heads = edited.select("conv_id", "stretch", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("long").alias("same"),
                          F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), "edits", "enter",
                          "cost", "blank", "duplicate", "truncated", "illegal", "first", "last")
    texts = turns.select("conv_id", "stretch", "turn", "same", "role", "text")
    stream = texts.unionByName(heads, allowMissingColumns=True).select(heads.columns)
    written = _in_runs(stream, ["conv_id"], ["stretch", F.col("edits").isNull(), "turn", "same"], write_out,
                       "conv_id long, cost long, blank long, duplicate long, truncated long, illegal long, audit string, "
                       "repaired_sha256 string")
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = rows.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))
    return gaps.join(written, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                                                "repaired_sha256")
