"""A hierarchical navigable small-world graph over one shard of unit vectors, searched in batches."""

from __future__ import annotations

import io

import numpy as np

BATCH = 256


class GraphIndex:
    """Layers of neighbour lists; each layer holds about one in ``degree`` of the vectors below it.

    Layers are built from the top, and a vector is linked to near but mutually
    distant ones, so that a search can leave a cluster of copies.
    """

    def __init__(self, vectors: np.ndarray, degree: int = 16, beam: int = 48):
        self.vectors, self.degree = vectors, degree
        draws = np.random.default_rng(len(vectors)).random(len(vectors))
        self.levels = np.minimum((-np.log(np.maximum(draws, 1e-12)) / np.log(degree)).astype(int), 4)
        self.order = np.argsort(-self.levels, kind="stable")
        self.layers: list[np.ndarray] = []
        for level in range(self.levels.max(initial=0), -1, -1):
            members = self.order[: np.count_nonzero(self.levels >= level)]
            links = np.full((len(vectors), 2 * degree), -1, np.int32)
            for first in range(0, len(members), BATCH):
                self._insert(links, members[first : first + BATCH], first > 0, beam)
            self.layers.append(links)

    def packed(self) -> bytes:
        """The graph without its vectors, for ``restored``; a layer takes room for its members only."""
        sizes = np.cumsum(np.bincount(self.levels)[::-1])
        links = [layer[self.order[:size]] for layer, size in zip(self.layers, sizes, strict=True)]
        file = io.BytesIO()
        np.savez(file, levels=self.levels, order=self.order, sizes=sizes, links=np.concatenate(links))
        return file.getvalue()

    @classmethod
    def restored(cls, vectors: np.ndarray, packed: bytes) -> GraphIndex:
        """The graph that ``packed`` was made of, over the same vectors."""
        index, stored = cls.__new__(cls), np.load(io.BytesIO(packed))
        index.vectors, index.levels, index.order, index.layers = vectors, stored["levels"], stored["order"], []
        sizes, members = stored["sizes"], stored["links"]
        index.degree = members.shape[1] // 2
        for last, size in zip(np.cumsum(sizes), sizes, strict=True):
            links = np.full((len(vectors), members.shape[1]), -1, np.int32)
            links[index.order[:size]] = members[last - size : last]
            index.layers.append(links)
        return index

    def _insert(self, links: np.ndarray, new: np.ndarray, started: bool, beam: int) -> None:
        among = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(among, -2)
        near = np.argsort(-among, axis=1)[:, :beam]
        ids, sims = new[near], np.take_along_axis(among, near, 1)
        if started:
            old, old_sims = self._beam(links, self.vectors[new], self._enter(self.vectors[new]), beam)
            ids, sims = np.concatenate([ids, old], 1), np.concatenate([sims, old_sims], 1)
        chosen = self._diverse(ids, sims, self.degree)
        links[new, : self.degree] = chosen
        source, target = np.repeat(new, self.degree), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        back = np.argsort(target, kind="stable")
        source, target = source[back], target[back]
        owners, firsts, counts = np.unique(target, return_index=True, return_counts=True)
        if not len(owners):
            return
        width = int(counts.max())
        offered = np.full((len(owners), width), -1, np.int64)
        offered[np.repeat(np.arange(len(owners)), counts), np.arange(len(target)) - np.repeat(firsts, counts)] = source
        ids = np.concatenate([links[owners], offered], 1)
        sims = np.where(ids < 0, -2, np.einsum("bmd,bd->bm", self.vectors[ids], self.vectors[owners]))
        links[owners] = self._diverse(ids, sims, 2 * self.degree)

    def _diverse(self, ids: np.ndarray, sims: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` ids per row: first those nearer to the row's vector than to one chosen before, then the nearest."""
        order = np.argsort(-sims, axis=1, kind="stable")[:, : 3 * self.degree]
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        between = np.einsum("bmd,bnd->bmn", self.vectors[ids], self.vectors[ids])
        kept = np.zeros(ids.shape, bool)
        for i in range(ids.shape[1]):
            kept[:, i] = (np.where(kept, between[:, i], -2).max(1) < sims[:, i]) & (sims[:, i] > -2)
        repeated = (ids[:, :, None] == ids[:, None, :]) & np.tri(ids.shape[1], k=-1, dtype=bool)
        rank = np.where(repeated.any(2) | (sims <= -2), 2, np.where(kept, 0, 1))
        first = np.argsort(rank, axis=1, kind="stable")[:, :most]
        out = np.where(np.take_along_axis(rank, first, 1) < 2, np.take_along_axis(ids, first, 1), -1)
        return np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=-1)

    def _enter(self, queries: np.ndarray) -> np.ndarray:
        """For each query a near member of the layer above the next one to search."""
        at = np.full((len(queries), 1), self.order[0])
        for links in self.layers:
            at = self._beam(links, queries, at, 4)[0][:, :1]
        return at

    def _beam(self, links: np.ndarray, queries: np.ndarray, at: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best vectors met per query, walking a layer from the entries ``at``."""
        rows = np.arange(len(queries))[:, None]
        ids = np.concatenate([at, np.full((len(queries), beam - at.shape[1]), -1)], 1)
        sims = np.where(ids < 0, -2, np.einsum("bmd,bd->bm", self.vectors[ids], queries))
        walked, met = ids < 0, np.zeros((len(queries), len(self.vectors) + 1), bool)
        met[rows, at] = True
        met[:, -1] = True
        while not walked.all():
            best = np.argsort(np.where(walked, 3, -sims), axis=1)[:, :4]
            usable = ~np.take_along_axis(walked, best, 1)
            np.put_along_axis(walked, best, True, 1)
            near = np.where(usable[:, :, None], links[np.take_along_axis(ids, best, 1)], -1).reshape(len(queries), -1)
            near = np.where(met[rows, near], -1, near)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            met[rows, near] = True
            found = np.where(near < 0, -2, np.einsum("bmd,bd->bm", self.vectors[near], queries))
            ids, sims, walked = (np.concatenate(x, 1) for x in ((ids, near), (sims, found), (walked, near < 0)))
            top = np.argpartition(-sims, beam - 1, axis=1)[:, :beam]
            ids, sims, walked = (np.take_along_axis(x, top, 1) for x in (ids, sims, walked))
        return ids, sims

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, vector) with a product of ``least`` or more.

        A query whose beam is full of such vectors searches again with a wider
        one; a beam of an eighth of the shard is a scan of all its vectors.
        """
        found, left = [], np.arange(len(queries))
        while len(left):
            again = []
            for first in range(0, len(left), BATCH):
                rows = left[first : first + BATCH]
                if 8 * beam >= len(self.vectors):
                    q, v = np.nonzero(queries[rows] @ self.vectors.T >= least)
                    found.append((rows[q], v))
                    continue
                ids, sims = self._beam(self.layers[-1], queries[rows], self._enter(queries[rows]), beam)
                full = (sims >= least).all(1)
                again.append(rows[full])
                q, place = np.nonzero((sims >= least) & ~full[:, None])
                found.append((rows[q], ids[q, place]))
            left, beam = np.concatenate([np.zeros(0, int), *again]), 4 * beam
        return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
