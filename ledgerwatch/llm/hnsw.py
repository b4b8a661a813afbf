"""Hierarchical navigable small-world graphs in numpy, built and searched in batches.

All queries of a batch walk the graph in lockstep, so every step is a handful of
array operations. Nodes are ordered by level, highest first: the nodes of a layer
are a prefix of all nodes, and node 0 is the entry point.
"""

from __future__ import annotations

import numpy as np

LINKS = 16       # neighbours in the upper layers; twice as many in the lowest
BUILD_BEAM = 64  # beam width while building
BATCH = 256      # nodes inserted, or queries searched, together
NONE = -1


def _select(sims: np.ndarray, ids: np.ndarray, vectors: np.ndarray, keep: int) -> np.ndarray:
    """Up to ``keep`` neighbours a row: near ones that are not nearer to one already taken, then the nearest of the rest.

    ``sims`` and ``ids`` hold the candidates of each row; ``ids`` is NONE where there is none.
    """
    out = np.full((len(ids), keep), NONE, np.int32)
    for a in range(0, len(ids), BATCH):
        order = np.argsort(-sims[a:a + BATCH], axis=1, kind="stable")
        near = np.take_along_axis(ids[a:a + BATCH], order, 1)
        sim = np.take_along_axis(sims[a:a + BATCH], order, 1)
        own = vectors[near]
        mutual = own @ own.transpose(0, 2, 1)
        taken = np.zeros(near.shape, bool)
        room = np.full(len(near), keep)
        for k in range(near.shape[1]):
            closest = np.where(taken[:, :k], mutual[:, k, :k], -2).max(1, initial=-2)
            take = (near[:, k] != NONE) & (room > 0) & (sim[:, k] > closest)
            taken[:, k] = take
            room -= take
        rank = np.where(near == NONE, 2, ~taken).argsort(1, kind="stable")[:, :keep]
        out[a:a + BATCH, :rank.shape[1]] = np.take_along_axis(near, rank, 1)
    return out


class Graph:
    """A graph over unit vectors; similarity is the inner product."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 0) -> tuple[Graph, np.ndarray]:
        """The graph, and the order of its nodes as positions in ``vectors``."""
        n = len(vectors)
        levels = (-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(int)
        order = np.argsort(-levels, kind="stable")
        levels = levels[order]
        layers = [np.full((int((levels >= k).sum()), LINKS * (1 + (k == 0))), NONE, np.int32)
                  for k in range(int(levels[0]) + 1)]
        graph = cls(np.ascontiguousarray(vectors[order], np.float32), layers)
        start = 1
        while start < n:
            level = int(levels[start])
            stop = min(start + min(BATCH, max(1, start // 2)), n, int((levels >= level).sum()))
            graph._insert(start, stop, level)
            start = stop
        return graph, order

    def _insert(self, start: int, stop: int, level: int) -> None:
        new = np.arange(start, stop, dtype=np.int32)
        queries = self.vectors[start:stop]
        entry = np.zeros((len(new), 1), np.int32)
        among = queries @ queries.T
        np.fill_diagonal(among, -2)
        for k in range(len(self.layers) - 1, -1, -1):
            ids, sims = self._walk(queries, k, entry, BUILD_BEAM if k <= level else 8)
            entry = ids[:, :8]
            if k > level:
                continue
            # Nodes of one batch don't find each other in the graph yet; they are compared directly.
            side = min(len(new), BUILD_BEAM)
            best = np.argpartition(-among, side - 1, axis=1)[:, :side]
            ids = np.concatenate([ids, np.where(best == np.arange(len(new))[:, None], NONE, new[best])], 1)
            sims = np.concatenate([sims, np.take_along_axis(among, best, 1)], 1)
            sims[ids == NONE] = -3
            layer = self.layers[k]
            layer[start:stop] = _select(sims, ids, self.vectors, LINKS)[:, :layer.shape[1]] if k else \
                np.pad(_select(sims, ids, self.vectors, LINKS), ((0, 0), (0, LINKS)), constant_values=NONE)
            self._link_back(k, new)

    def _link_back(self, k: int, new: np.ndarray) -> None:
        """Make the new nodes' links mutual; a full node keeps its best."""
        layer = self.layers[k]
        width = layer.shape[1]
        to = layer[new].ravel()
        by = np.repeat(new, width)
        by, to = by[to != NONE], to[to != NONE]
        sims = np.einsum("ij,ij->i", self.vectors[by], self.vectors[to])
        order = np.lexsort((-sims, to))
        by, to = by[order], to[order]
        nodes, first, counts = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, counts)
        extra = np.full((len(nodes), width), NONE, np.int32)
        ok = place < width
        extra[np.repeat(np.arange(len(nodes)), counts)[ok], place[ok]] = by[ok]
        old = layer[nodes]
        extra[(extra[:, :, None] == old[:, None, :]).any(2)] = NONE
        ids = np.concatenate([old, extra], 1)
        simple = (ids != NONE).sum(1) <= width
        packed = np.take_along_axis(ids, np.argsort(ids == NONE, axis=1, kind="stable"), 1)[:, :width]
        layer[nodes[simple]] = packed[simple]
        full = np.flatnonzero(~simple)
        for a in range(0, len(full), BATCH):
            rows = full[a:a + BATCH]
            sims = np.einsum("ijk,ik->ij", self.vectors[ids[rows]], self.vectors[nodes[rows]])
            sims[ids[rows] == NONE] = -3
            layer[nodes[rows]] = _select(sims, ids[rows], self.vectors, width)

    def _walk(self, queries: np.ndarray, k: int, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` nodes of layer ``k`` for each query, nearest first."""
        layer, rows = self.layers[k], np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(layer) + 1), bool)  # the last column takes NONE
        seen[:, NONE] = True
        ids, sims = np.full((len(queries), beam), NONE, np.int32), np.full((len(queries), beam), -3, np.float32)
        opened = np.ones((len(queries), beam), bool)
        fresh, step, live = entry, max(4, beam // 16), np.arange(len(queries))
        while len(live):
            at = rows[:len(live)]
            fresh = np.sort(fresh, axis=1)
            again = np.zeros(fresh.shape, bool)
            again[:, 1:] = fresh[:, 1:] == fresh[:, :-1]
            fresh = np.where(again | seen[live[:, None], fresh], NONE, fresh)
            seen[live[:, None], fresh] = True
            near = np.einsum("ijk,ik->ij", self.vectors[fresh], queries[live])
            near[fresh == NONE] = -3
            all_ids = np.concatenate([ids[live], fresh], 1)
            all_sims = np.concatenate([sims[live], near], 1)
            all_open = np.concatenate([opened[live], fresh == NONE], 1)
            best = np.argpartition(-all_sims, beam - 1, axis=1)[:, :beam]
            ids[live], sims[live] = all_ids[at, best], all_sims[at, best]
            now = all_open[at, best]
            # Each query opens the best nodes of its beam that it has not opened yet.
            rank = np.where(now, -4, sims[live])
            some = min(step, beam)
            pick = np.argpartition(-rank, some - 1, axis=1)[:, :some]
            real = rank[at, pick] > -3
            now[at, pick] = True
            opened[live] = now
            fresh = np.where(real[:, :, None], layer[np.where(real, ids[live][at, pick], 0)], NONE).reshape(len(live), -1)
            going = real.any(1)
            live, fresh = live[going], fresh[going]
        order = np.argsort(-sims, axis=1, kind="stable")
        return np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` nodes found for each query and their similarities; NONE fills up."""
        beam = min(beam, len(self.vectors))
        found = []
        batch = max(4, min(BATCH, BATCH * BUILD_BEAM // beam))
        for a in range(0, len(queries), batch):
            part = queries[a:a + batch]
            entry = np.zeros((len(part), 1), np.int32)
            for k in range(len(self.layers) - 1, 0, -1):
                entry = self._walk(part, k, entry, 8)[0]
            found.append(self._walk(part, 0, entry, beam))
        return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])
