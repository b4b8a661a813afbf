"""Near-duplicate embeddings against all pairwise cosines."""

from __future__ import annotations

import numpy as np

from ledgerwatch.llm import embedding_duplicates as E


def expected(rows):
    """``{id: (links, smallest id reachable)}`` from every pair of usable rows."""
    usable = lambda v, label: v and label is not None and None not in v and np.isfinite(v).all() and any(v)
    out = {i: (0, i) for i, _, _ in rows}
    for space in {(len(v), label) for _, v, label in rows if usable(v, label)}:
        own = [(i, v) for i, v, label in rows if usable(v, label) and (len(v), label) == space]
        ids, m = np.array([i for i, _ in own]), np.array([v for _, v in own], np.float64)
        norms = np.linalg.norm(m, axis=1)
        linked = m @ m.T / np.outer(norms, norms) >= 0.93
        np.fill_diagonal(linked, False)
        low = ids.copy()
        while True:
            new = np.minimum(low, np.where(linked, low, low.max()).min(1))
            if (new == low).all():
                break
            low = new
        out |= {int(i): (int(n), int(c)) for i, n, c in zip(ids, linked.sum(1), low)}
    return out


def check(df):
    want = expected([(r.vec_id, r.embedding, r.label) for r in df.collect()])
    got = E.embedding_duplicates(df).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_all_embeddings(spark, data_dir):
    check(spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet"))


def test_several_shards_and_hot_group(spark, monkeypatch):
    monkeypatch.setattr(E, "SHARD", 150)
    rng = np.random.default_rng(1)
    centre = rng.normal(size=16)
    rows = [(i, (centre + rng.normal(size=16) * 0.15).tolist(), 1) for i in range(300)]
    rows += [(300 + i, rng.normal(size=16).tolist(), 1 + i % 2) for i in range(200)]
    rows += [(500 + i, rows[0][1], 1) for i in range(100)]
    check(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, 1), (2, [], 1), (3, [0.0, 0.0], 1), (4, [1.0, None], 1), (5, [1.0, nan], 1), (6, [inf, 1.0], 1),
            (7, [1.0, 2.0], None), (8, [1.0, 2.0], 1), (9, [2.0, 4.0], 1), (10, [2.0, 4.0], 1), (11, [1.0, 2.0, 0.0], 1),
            (12, [1.0, 2.0], 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    check(df)
    assert E.embedding_duplicates(df.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, [1.0, 2.0], 1), (3, [1.0, 2.0], 1)], df.schema)
    assert {(r.vec_id, r.n_links, r.component_id) for r in E.embedding_duplicates(odd).collect()} == {(None, 1, None), (3, 1, 3)}


def test_ids_that_are_null_or_repeated_join_nothing(spark):
    rows = [(None, [1.0, 2.0], 1), (None, [1.0, 2.1], 1), (4, [1.0, 2.2], 1), (None, [5.0, -1.0], 2), (6, [5.0, -1.1], 2),
            (2, [9.0, 0.0], 3), (2, [0.0, 9.0], 3), (7, [0.1, 9.0], 3), (2, [1.0, 1.0], 4)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("low", E.F.lit("clash"))
    got = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in E.embedding_duplicates(df).collect() if r.vec_id)
    assert got == [(2, 0, 2), (2, 0, 2), (2, 1, 2), (4, 2, 4), (6, 1, 6), (7, 1, 2)]


def test_links_out_of_reach_of_the_graph_are_found():
    rng = np.random.default_rng(3)
    vectors = E._unit(np.concatenate([rng.normal(size=(200, 8)), rng.normal(size=8) + rng.normal(size=(100, 8)) * 0.1]))
    graph, _ = E.Graph.build(vectors)
    for layer in graph.layers:
        layer[:] = E.NONE
    assert (E.found_links(graph, graph.vectors, 0.93) == (graph.vectors @ graph.vectors.T >= 0.93 - E.SLACK)).all()
