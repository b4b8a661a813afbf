"""Find and repair faults in the structure of conversations at the least cost.

A repaired conversation has an optional system turn, then user and assistant turns in
alternation. Rows may be kept, given another role or deleted, and empty turns inserted.
The cheapest edits come from a dynamic program over four states (what the last turn was).
Equal consecutive rows form a run; the costs to finish after a run become those before it
through the binary powers of the row's min-plus transition, which are cached. A second
walk, forwards, unrolls the choices. Conversations are cut into parts of any number: a
part's runs combine to one small matrix, so a long conversation is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerwatch.llm.ordered import PART_BITS, in_order, joined_sha256, part
from ledgerwatch.llm.storage import stored

START, SYSTEM, USER, ASSISTANT = range(4)  # the last turn, and the role of a row; START as a row's role: none of these
ROLES = {USER: "user", ASSISTANT: "assistant"}
STATES = range(4)
FINE, TRUNCATED, SPOILT = range(3)         # faults of a row; a spoilt one has to go
DELETE, INSERT, REROLE = 3, 2, 2           # costs; keeping is free, and a truncated row that stays costs 1
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
INK = r"[^\x20\x09-\x0D]"

Costs = tuple[float, ...]  # for each state, the least cost from there to the end


def follows(state: int) -> int:
    """The role that has to come next, unless it is a leading system turn."""
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=None)
def edits(role: int, fault: int, state: int) -> tuple[tuple[str, float, int], ...]:
    """What may happen to a row in a state: letter, cost and next state, in the order of the letters."""
    out = [("D", DELETE, state)]
    if fault != SPOILT:
        if role == follows(state) or (role, state) == (SYSTEM, START):
            out.append(("K", fault, role))
        out.append(("R", REROLE + fault, follows(state)))
    return tuple(out)


def with_inserts(costs: Costs) -> Costs:
    """The costs if empty turns may be inserted first."""
    best = list(costs)
    for _ in STATES:
        best = [min(best[s], INSERT + best[follows(s)]) for s in STATES]
    return tuple(best)


END = with_inserts(tuple(0 if s in (START, ASSISTANT) else inf for s in STATES))


@lru_cache(maxsize=None)
def power(role: int, fault: int, k: int) -> tuple[Costs, ...]:
    """The min-plus transition of 2 ** k equal rows: cost from each state to each state."""
    if k == 0:
        columns = []
        for target in STATES:
            one = [min((c for _, c, n in edits(role, fault, s) if n == target), default=inf) for s in STATES]
            columns.append(with_inserts(tuple(one)))
        return tuple(zip(*columns))
    half = power(role, fault, k - 1)
    return tuple(tuple(min(half[s][m] + half[m][t] for m in STATES) for t in STATES) for s in STATES)


@lru_cache(maxsize=1 << 16)
def before_run(role: int, fault: int, length: int, after: Costs) -> Costs:
    """The costs before a run of equal rows, from those after it."""
    k = 0
    while length:
        if length & 1:
            after = tuple(min(c + a for c, a in zip(row, after)) for row in power(role, fault, k))
        length, k = length >> 1, k + 1
    return after


@lru_cache(maxsize=1 << 16)
def choose(role: int, fault: int, state: int, after: Costs) -> tuple[str, int]:
    """The least letters among the cheapest edits up to and with a row, and the state after it."""
    here, letters = before_run(role, fault, 1, after), ""
    while True:
        options = [(letter, cost + after[n], n) for letter, cost, n in edits(role, fault, state)]
        options.append(("I", INSERT + here[follows(state)], follows(state)))
        letter, _, following = min(o for o in options if o[1] == here[state])
        letters, state = letters + letter, following
        if letter != "I":
            return letters, state


def part_matrix(rows: list[tuple[int, int]]) -> list[list[float]]:
    """The min-plus transition of all rows ``(role, fault)`` of a part, inserts before each row included."""
    columns = [tuple(0.0 if s == t else inf for s in STATES) for t in STATES]
    for (role, fault), run in groupby(reversed(rows)):
        length = sum(1 for _ in run)
        columns = [before_run(role, fault, length, c) for c in columns]
    return [list(row) for row in zip(*columns)]


def unroll(rows: list[tuple[int, int]], state: int, after: Costs) -> tuple[str, list[tuple[int | None, str | None]], int]:
    """The edits of a part from a state on; the turns that they leave; the state after them.

    A turn is the index of its row (None if inserted) and its new role (None if it keeps its own).
    """
    known = []
    for (role, fault), run in groupby(reversed(rows)):
        for _ in run:
            least = min(after)
            after = tuple(a - least for a in after)  # only differences matter, and few of them occur
            known.append(after)
            after = before_run(role, fault, 1, after)
    audit, turns = [], []
    for i, ((role, fault), costs) in enumerate(zip(rows, reversed(known))):
        letters, following = choose(role, fault, state, costs)
        audit.append(letters)
        for letter in letters:
            if letter != "D":
                turns.append((None if letter == "I" else i, None if letter == "K" else ROLES[follows(state)]))
                state = role if letter == "K" else follows(state)
        state = following
    return "".join(audit), turns, state


def _per_row(df: DataFrame, function: Callable[..., list[dict]], schema: str) -> DataFrame:
    """The rows that ``function`` makes of each row's values."""
    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([new for row in zip(*(c.to_pylist() for c in batch.columns)) for new in function(*row)], schema=kinds)

    return df.mapInArrow(run, schema)


def _weigh(conv: int, number: int, rows: list[dict]) -> list[dict]:
    kinds = [r["kind"] for r in rows]
    return [{"conv_id": conv, "part": number, "matrix": part_matrix([(r["kind"], r["fault"]) for r in rows]), "first": kinds[0], "last": kinds[-1],
             "illegal": sum(pair not in LEGAL for pair in zip(kinds, kinds[1:]))}]


def _connect(conv: int, parts: list[dict]) -> list[dict]:
    """The costs after each part, and those of the whole conversation."""
    costs = [END]
    for p in reversed(parts):
        costs.append(tuple(min(c + a for c, a in zip(row, costs[-1])) for row in p["matrix"]))
    costs.reverse()
    illegal = sum(p["illegal"] for p in parts) + sum((a["last"], b["first"]) not in LEGAL for a, b in zip(parts, parts[1:]))
    return [{"conv_id": conv, "part": p["part"], "opens": i == 0, "closes": i == len(parts) - 1, "after": list(costs[i + 1]),
             "cost": int(costs[0][START]), "illegal": illegal} for i, p in enumerate(parts)]


def _ways(conv: int, number: int, rows: list[dict], opens: bool, closes: bool, after: list[float]) -> list[dict]:
    """The edits of a part for each state in which it may begin."""
    found = []
    for start in (START,) if opens else STATES:
        audit, turns, end = unroll([(r["kind"], r["fault"]) for r in rows], start, tuple(after))
        while closes and end not in (START, ASSISTANT):
            end, audit = follows(end), audit + "I"
            turns.append((None, ROLES[end]))
        found.append({"conv_id": conv, "part": number, "start": start, "end": end, "audit": audit,
                      "turns": [{"source": None if i is None else rows[i]["at"], "given": role} for i, role in turns]})
    return found


def _marked(turns: DataFrame) -> DataFrame:
    """The turns in order, with each row's role and first fault as symbols."""
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text")).dropna(subset=["conv_id"])
    rows = in_order(rows, "conv_id", "turn", "role", "text").withColumns({
        "part": part(), "same": F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256),
        "blank": ~F.col("text").rlike(INK), "cut": ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")})
    rows = stored(rows, "ordered_turns")
    first = rows.groupBy("conv_id", "same").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START)
    rows = rows.join(first, "at", "left").withColumn("repeated", F.col("first").isNull() & ~F.col("blank"))
    fault = F.when(F.col("blank") | F.col("repeated"), SPOILT).when(F.col("cut"), TRUNCATED).otherwise(FINE)
    return stored(rows.withColumns({"kind": role, "fault": fault}).drop("first", "same", "cut"), "marked_turns")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Faults and edits of each conversation, and the repaired turns.

    ``turns`` holds ``conv_id, turn, role, text``, ordered by turn (nulls first), role and text.
    A null role or text counts as one space. ``conversations`` may name further ``conv_id``
    without turns. Rows without ``conv_id`` belong to no conversation.

    The first table has one row for each conversation: ``conv_id, gaps`` (turn numbers missing
    between the first and last), the numbers of rows that are ``blank``, ``duplicate`` or
    ``truncated`` (the first of these counts), ``illegal`` (neighbours whose roles may not follow
    each other), ``cost``, and ``audit``: the edits' initials in order (Keep, Rerole, Delete, Insert),
    the least in code-point order among the cheapest. The second one has ``conv_id, at, role, text``
    for each turn after the repair, ordered by ``at``.
    """
    rows = _marked(turns)
    parts = stored(rows.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct("at", "kind", "fault"))).alias("rows")), "turn_parts")

    weighed = _per_row(parts, _weigh, "conv_id long, part long, matrix array<array<double>>, first int, last int, illegal long")
    joined = weighed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "first", "last", "illegal", "matrix"))).alias("parts"))
    joined = stored(_per_row(joined, _connect, "conv_id long, part long, opens boolean, closes boolean, after array<double>, cost long, illegal long"),
                    "part_costs")
    ways = parts.join(joined, ["conv_id", "part"]).select("conv_id", "part", "rows", "opens", "closes", "after")
    ways = stored(_per_row(ways, _ways, "conv_id long, part long, start int, end int, audit string, turns array<struct<source:long,given:string>>"),
                  "part_edits")
    # Each part begins in the state in which the one before it ends.
    none = F.array().cast("array<struct<part:bigint,start:int>>")
    chain = F.aggregate(F.array_sort(F.collect_list(F.struct("part", "start", "end"))),
                        F.struct(F.lit(START).alias("state"), F.lit(-1).cast("long").alias("part"), none.alias("taken")),
                        lambda so_far, way: F.when((way.part > so_far.part) & (way.start == so_far.state), F.struct(
                            way.end.alias("state"), way.part.alias("part"),
                            F.concat(so_far.taken, F.array(F.struct(way.part.alias("part"), way.start.alias("start")))).alias("taken"))).otherwise(so_far),
                        lambda so_far: so_far.taken)
    taken = ways.groupBy("conv_id").agg(chain.alias("taken")).select("conv_id", F.inline("taken"))
    ways = stored(ways.join(taken, ["conv_id", "part", "start"]), "chosen_edits")

    audits = ways.groupBy("conv_id").agg(F.array_join(F.array_sort(F.collect_list(F.struct("part", "audit"))).audit, "").alias("audit"))
    faults = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        F.count_if("blank").alias("blank"), F.count_if("repeated").alias("duplicate"), F.count_if(F.col("fault") == TRUNCATED).alias("truncated"))
    report = faults.join(joined.filter("closes").select("conv_id", "illegal", "cost"), "conv_id").join(audits, "conv_id")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct()
        report = report.join(ids, "conv_id", "full").fillna(0).fillna("")
    edited = ways.select("conv_id", "part", F.posexplode("turns")).select("conv_id", (F.shiftleft("part", PART_BITS) + F.col("pos")).alias("order"), "col.*")
    repaired = (edited.join(rows.select(F.col("at").alias("source"), "role", "text"), "source", "left")
                .select("conv_id", F.col("order").alias("at"), F.coalesce("given", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    return report, repaired


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The report of ``repair_conversations`` with ``repaired_sha256``, the hash of the repaired turns as lines ``role:text``."""
    report, repaired = repair_conversations(turns, conversations)
    lines = repaired.select(F.col("conv_id").alias("key"), "at", F.concat("role", F.lit(":"), "text").alias("piece"))
    hashes = joined_sha256(lines, "\n").withColumnsRenamed({"key": "conv_id", "sha256": "repaired_sha256"})
    return (report.join(hashes, "conv_id", "left")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256))))
