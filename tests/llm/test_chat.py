"""Formatted conversations are read back exactly. All turns with markers in them are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

from ledgerwatch.llm import chat


def check(df):
    key = lambda r: (r.conv_id is not None, r.conv_id or 0)
    order = lambda r: (*key(r), r.turn is not None, r.turn or 0, r.role or "", (r.text or "").encode())
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r.conv_id: r for r in chat.conversation_digests(df).collect()}
    want = {k: list(g) for k, g in groupby(sorted(df.collect(), key=order), key)}
    assert len(got) == len(want)
    for turns in want.values():
        r = got[turns[0].conv_id]
        learned = "".join(t.text or "" for t in turns if t.role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(turns), len(learned), sha(learned))
        assert r.turns_sha256 == sha("".join(f"{t.role or ''}\n{t.text or ''}\n" for t in turns))


def test_all_conversations(spark, data_dir):
    check(spark.read.parquet(f"{data_dir}/sf0.1/conversations.parquet"))


def test_texts_that_imitate_markers(spark):
    rng = random.Random(1)
    parts = ["\\", "<", "</turn>\n", "<turn>", "<text>", "assistant", "é", "\U0001f600", "\n", "a ", "\x00"]
    rows = [(i // 5 if i % 50 else None, rng.choice([None, 0, 1, 2]), rng.choice(["user", "assistant", None, "a<text>\\"]),
             rng.choice([None, "", *["".join(rng.choices(parts, k=9)) for _ in range(8)]]), "x") for i in range(2000)]
    rows += [(999, 1, "assistant", "long < text " * 200_000, "x"), (999, 2, "assistant", "end\\", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    check(df)
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_layout(spark):
    df = spark.createDataFrame([(1, 1, "assistant", "a<b"), (1, 0, "user", "é")], "conv_id long, turn long, role string, text string")
    row = chat.format_conversations(df).first()
    assert row.formatted == "<turn>user<text>é</turn>\n<turn>assistant<text>a\\<b</turn>\n"
    assert [row.formatted[a:b] for a, b in zip(row.loss_starts, row.loss_stops)] == ["a\\<b"]
