"""Repaired conversations against a search through all edits. The turns are made up and damaged for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import structure_repair

TURNS = "conv_id long, turn int, role string, text string"


def brute_force(rows: list[tuple[int | None, str, str]]) -> tuple:
    """By a best-first search over (cost, edits), which meets the cheapest and least edits first."""
    seen, faults = set(), []
    for _, role, text in rows:
        ink = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not ink else "duplicate" if (role, text) in seen else "truncated" if ink[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, lines = heapq.heappop(queue)
        if (i, roles[-1:]) in done:
            continue
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if i <= len(rows):
            done.add((i, roles[-1:]))
        steps = [("I", 2, 0, "user", ""), ("I", 2, 0, "assistant", "")]
        if i < len(rows):
            role, text = rows[i][1:]
            steps.append(("D", 3, 1, "", ""))
            if faults[i] not in ("blank", "duplicate"):
                late = faults[i] == "truncated"
                steps += [("K", late, 1, role, text), ("R", 2 + late, 1, "user", text), ("R", 2 + late, 1, "assistant", text)]
        for letter, price, used, role, text in steps:
            new = roles + (role[:1] or "?" if letter != "D" else "")
            if letter == "D" or re.fullmatch("s?(ua)*u?", new):
                heapq.heappush(queue, (cost + price, audit + letter, i + used, new, lines + (() if letter == "D" else (f"{role}:{text}",))))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed: int, n: int) -> list[tuple[int, int | None, str, str]]:
    rng = random.Random(seed)
    rows = []
    for c in range(n):
        for i in range(rng.choice([1, 3, 6, 9])):
            turn = None if rng.random() < 0.05 else i * rng.choice([1, 1, 2])
            rows.append((c, turn, rng.choice(["user", "assistant"] * 4 + ["system", "tool", ""]), rng.choice(["a.", "b!", "c? ", "d", "\t", "é.", f"{i}."])))
    return rows


def expected(rows) -> dict[int, tuple]:
    by_id: dict[int, list] = {}
    for c, *row in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2], r[3])):
        by_id.setdefault(c, []).append(tuple(row))
    return {c: brute_force(inside) for c, inside in by_id.items()}


def report_of(df) -> dict[int, tuple]:
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    return {r.conv_id: tuple(r[c] for c in columns) for r in df.collect()}


@pytest.mark.parametrize("parts", [1, 40])
def test_cheapest_least_edits(spark, monkeypatch, parts):
    if parts > 1:  # cut conversations into several parts, as a very long one would be
        monkeypatch.setattr(structure_repair, "in_order", lambda rows, *order: rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                            .withColumn("at", F.monotonically_increasing_id()))
    rows = made_up(parts, 60)
    assert report_of(structure_repair.repair_digests(spark.createDataFrame(rows, TURNS))) == expected(rows)


def test_long_runs_nulls_and_absent_turns(spark):
    rows = [(1, i, "user", f"{i}.") for i in range(3000)]
    turns = spark.createDataFrame([(*r, 0) for r in [*rows, (2, None, None, None), (None, 1, "user", "a.")]], TURNS + ", at int")
    got = report_of(structure_repair.repair_digests(turns, spark.createDataFrame([(3,), (None,)], "conv_id long")))
    empty = hashlib.sha256(b"").hexdigest()
    assert got[1][5:7] == (3000, "KR" * 1500)
    assert got[2] == (0, 1, 0, 0, 0, 3, "D", empty)
    assert got[3] == (0, 0, 0, 0, 0, 0, "", empty)
    assert set(got) == {1, 2, 3}


def test_no_rows(spark):
    assert structure_repair.repair_digests(spark.createDataFrame([], TURNS)).count() == 0
