"""The prefix trie against a brute-force version. The turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from ledgerwatch.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn int, role string, text string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, inside in members.items():
        below = [m for m in members if m[:len(node)] == node]
        leaf = [m for m in below if not any(len(o) == len(m) + 1 and o[:len(m)] == m for o in below)]
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        out.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
                 sum(len(o) == len(node) + 1 for o in below), len(leaf),
                 sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def trie_of(spark, conversations, **options):
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, TURNS), ids, **options).collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("piece", [200_000, 6])
def test_equals_brute_force(spark, piece):
    rng = random.Random(3)
    conversations = {c: [(rng.choice("ua"), "é" * rng.randint(0, 2)) for _ in range(rng.choice([0, 1, 4, 9]))] for c in range(60)}
    conversations[70] = conversations[71] = [("u", "x")] * 90  # one long branch
    assert trie_of(spark, conversations, piece=piece) == brute_force(conversations)


def test_nulls_ties_and_extra_columns(spark):
    rows = [(1, None, "u", "first"), (1, 0, None, None), (1, 0, "", ""), (2, 5, "u", "first"), (2, 6, "", ""), (2, 7, "", ""), (None, 0, "u", "lost")]
    turns = spark.createDataFrame([(*r, 0, "") for r in rows], TURNS + ", at int, node string")
    got = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie(turns).collect()}
    assert got == {(1, d): 2 for d in range(4)}


def test_no_turns(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie(empty).count() == 0
    assert prefix_trie(empty, spark.createDataFrame([(4,)], "conv_id long")).select("conv_id", "depth", "n_leaves").collect() == [(4, 0, 1)]
