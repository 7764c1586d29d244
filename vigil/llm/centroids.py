"""Centroid clustering (k-means) that looks again only at vectors whose cluster may have changed.

For every vector the distance to its own centroid has an upper bound and that to all others a
lower one.  While the gap between them is positive, the vector stays where it is.  Moving
centroids narrow all gaps of a cluster alike, so each cluster adds up its drift once and keeps a
heap of its vectors' gaps, offset by the drift at the time they went in.  A round pops the vectors
whose gap the drift has used up, compares these with all centroids exactly, and pushes them onto
the heap of their nearest.

Vectors are kept in blocks, each with its part of every heap.  A heap is stored in ascending order,
so what expires is a prefix.  Blocks report how the sums of the clusters change, and the driver
sees only the centroids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from vigil.llm.staging import Successive

ROUNDS = 5
BLOCK_ROWS = 4096
LARGEST = 1 << 26
_SLACK = 1e-9  # relative, far above the rounding of bounds
_STATE = "vec_ids array<long>, vectors binary, cluster array<int>, heap_sizes array<int>, heap_rows array<int>, heap_gaps array<double>, changes array<long>"


@dataclass(frozen=True)
class Round:
    """The centroids of a round, and how much drift each cluster has added up since the start."""

    centroids: np.ndarray
    drift: np.ndarray

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Exact squared distances of integer vectors to all centroids."""
        c = self.centroids
        most = max(np.abs(vectors).max(initial=0), np.abs(c).max(initial=0))
        if 4 * int(most) ** 2 * c.shape[1] < 1 << 53:  # floats hold these integers, and multiply faster
            vectors, c = vectors.astype(float), c.astype(float)
        return ((vectors * vectors).sum(axis=1)[:, None] - 2 * (vectors @ c.T) + (c * c).sum(axis=1)).astype(np.int64)

    def moved_to(self, centroids: np.ndarray) -> Round:
        """The next round: a gap narrows by the drift of the vector's own centroid and the largest of all others."""
        step = np.sqrt(((centroids - self.centroids).astype(float) ** 2).sum(axis=1))
        others = np.array([np.delete(step, i).max(initial=0) for i in range(len(step))])
        return Round(centroids, self.drift + step + others)


def _reassigned(block: dict, now: Round) -> dict:
    """A block after popping, rescanning and pushing the vectors whose gap has expired."""
    vectors = np.frombuffer(block["vectors"], np.int32).reshape(len(block["vec_ids"]), -1).astype(np.int64)
    k, cluster = len(now.centroids), np.array(block["cluster"], np.int32)
    edges = np.cumsum(block["heap_sizes"])[:-1]
    heaps = list(zip(np.split(np.asarray(block["heap_gaps"], float), edges), np.split(np.asarray(block["heap_rows"], np.int32), edges), strict=True))
    expired = [np.searchsorted(gaps, now.drift[c], "right") for c, (gaps, _) in enumerate(heaps)]
    popped = np.concatenate([rows[:n] for n, (_, rows) in zip(expired, heaps, strict=True)])
    distance = now.distances(vectors[popped])
    nearest = distance.argmin(axis=1).astype(np.int32)  # the first of equals
    own = np.sqrt(distance[np.arange(len(popped)), nearest])
    distance = distance.astype(float)
    distance[np.arange(len(popped)), nearest] = np.inf
    gap = np.sqrt(distance.min(axis=1, initial=np.inf)) - own + now.drift[nearest]
    gap -= _SLACK * (1 + own + now.drift[nearest])

    changes = np.zeros((k, vectors.shape[1] + 1), np.int64)  # of the clusters' sums and counts
    left = cluster[popped]
    counted = np.column_stack([vectors[popped], np.ones(len(popped), np.int64)])
    np.add.at(changes, nearest, counted)
    np.subtract.at(changes, left[left >= 0], counted[left >= 0])
    cluster[popped] = nearest

    merged = []
    for c, (n, (gaps, rows)) in enumerate(zip(expired, heaps, strict=True)):
        pushed = nearest == c
        gaps, rows = np.concatenate([gaps[n:], gap[pushed]]), np.concatenate([rows[n:], popped[pushed]])
        order = np.argsort(gaps, kind="stable")
        merged.append((gaps[order], rows[order]))
    heap_gaps, heap_rows = (np.concatenate(x) for x in zip(*merged, strict=True))
    return block | {"cluster": cluster, "heap_sizes": [len(rows) for _, rows in merged], "heap_rows": heap_rows, "heap_gaps": heap_gaps, "changes": changes.ravel()}


def _each_block(of: Callable[[dict], pd.DataFrame]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for block in part.to_dict("records"):
                yield of(block)

    return run


def clustered(vectors: DataFrame, start: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, cluster, distance) of every row, final centroids) after `rounds` rounds from `start`.

    `vectors` (vec_id long, v array<long>) holds integer vectors as long as the rows of `start`, with
    components up to LARGEST.  A round assigns every vector to its nearest centroid by squared
    distance, the smaller number of equals, and then moves each centroid that has vectors to their
    mean, rounded down.  In the end vectors are assigned once more.  Repeated rows each count.
    """
    k, dims = start.shape

    def blocks(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), BLOCK_ROWS):
                rows = part.iloc[at : at + BLOCK_ROWS]
                v = np.stack(rows["v"].to_numpy())
                if np.abs(v).max(initial=0) > LARGEST:
                    raise ValueError(f"a vector has a component beyond {LARGEST}")
                n = len(rows)  # all start on the first heap, expired
                yield pd.DataFrame([{"vec_ids": rows["vec_id"].to_numpy(), "vectors": v.astype(np.int32).tobytes(), "cluster": np.full(n, -1), "heap_sizes": [n] + [0] * (k - 1), "heap_rows": np.arange(n), "heap_gaps": np.full(n, -np.inf), "changes": []}])

    tables = Successive(vectors.sparkSession, "clusters")
    state = tables.replaced_by(vectors.select("vec_id", "v").mapInPandas(blocks, _STATE))
    now = Round(start.astype(np.int64), np.zeros(k))
    totals = [0] * (k * (dims + 1))
    for _ in range(rounds):
        state = tables.replaced_by(state.mapInPandas(_each_block(lambda block, now=now: pd.DataFrame([_reassigned(block, now)])), _STATE))
        # One row per component of a centroid, however many vectors there are.
        for at, change in state.select(F.posexplode("changes")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)"))).collect():
            totals[at] += int(change)
        sums = [totals[i : i + dims + 1] for i in range(0, len(totals), dims + 1)]
        now = now.moved_to(np.array([[x // own[-1] for x in own[:-1]] if own[-1] else old for own, old in zip(sums, now.centroids.tolist(), strict=True)], np.int64))

    def finished(block: dict) -> pd.DataFrame:
        cluster = _reassigned(block, now)["cluster"]
        v = np.frombuffer(block["vectors"], np.int32).reshape(len(cluster), -1).astype(np.int64)
        return pd.DataFrame({"vec_id": block["vec_ids"], "cluster": cluster, "distance": ((v - now.centroids[cluster]) ** 2).sum(axis=1)})

    return tables.replaced_by(state.mapInPandas(_each_block(finished), "vec_id long, cluster int, distance long")), now.centroids


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The `k` vectors with the smallest SHA-256 of seed and vec_id, in this order; fewer if there are fewer."""
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    return np.array([row["v"] for row in vectors.orderBy(order, "v").limit(k).select("v").collect()], np.int64)
