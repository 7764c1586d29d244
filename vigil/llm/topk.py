"""Exact top-k search by inner product over all vectors.

Queries and candidates are packed into blocks.  Each pair of blocks is one matrix product,
from which a partial selection keeps every query's best k; the lists of a query are merged
as a tree, first within groups of candidate blocks and then over the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from vigil.llm.staging import staged

TOP = 10
SCALE = 1024.0
QUERY_ROWS = 1024
SHARD_ROWS = 4096
_EXACT = float(1 << 53)


def whole_vectors(vectors: DataFrame, scale: float = SCALE) -> DataFrame:
    """(vec_id, dims, v): each component x as floor(scale * x), a long.

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col("embedding").isNotNull() & finite & F.col("vec_id").isNotNull()).select(
        "vec_id", F.size("embedding").alias("dims"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")
    )


def _blocks(vectors: DataFrame, blocks: int, name: str) -> DataFrame:
    """Vectors of equal length gathered into `blocks` numbered blocks: (dims, name, ids, components)."""
    return (
        vectors.groupBy("dims", F.pmod(F.xxhash64("vec_id", F.lit(5)), F.lit(blocks)).alias(name))
        .agg(F.array_sort(F.collect_set(F.struct("vec_id", "v"))).alias("rows"))
        .select("dims", name, F.col("rows.vec_id").alias(f"{name}_ids"), F.flatten("rows.v").alias(f"{name}_v"))
    )


def _best_of_tile(queries: np.ndarray, query_ids: np.ndarray, shard: np.ndarray, shard_ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query, candidate, score) of each query's best k in the shard, ties to the smaller id."""
    shard_ids, first = np.unique(shard_ids, return_index=True)
    query_ids, own_first = np.unique(query_ids, return_index=True)
    shard, queries = shard[first], queries[own_first]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(shard).max(initial=0)) * max(1, shard.shape[1])
    exact = largest * len(shard) < _EXACT
    scores = queries.astype(float) @ shard.T.astype(float) if exact else (queries @ shard.T)
    own = query_ids[:, None] == shard_ids[None, :]
    if exact:  # one number ranks by score and then by smaller id, so a partial selection is enough
        ranked = scores * len(shard) - np.arange(len(shard))
        ranked[own] = -np.inf
        keep = min(k, len(shard))
        at = np.argpartition(-ranked, keep - 1, axis=1)[:, :keep]
    else:
        at = np.lexsort((np.broadcast_to(shard_ids, scores.shape), -scores, own), axis=1)[:, :k]
    q = np.repeat(np.arange(len(queries)), at.shape[1])
    c = at.ravel()
    valid = ~own[q, c]
    q, c = q[valid], c[valid]
    return query_ids[q], shard_ids[c], scores[q, c].astype(np.int64)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` rows of `vectors` with the highest inner products.

    Both tables come from `whole_vectors`.  Rows of one length that share a vec_id count as one, the
    smallest vector.  A query isn't its own candidate, vectors of another length aren't comparable,
    and equal scores rank by smaller vec_id.  Queries with fewer candidates get all of them.
    """

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                q = np.asarray(row.query_v, np.int64).reshape(len(row.query_ids), row.dims)
                c = np.asarray(row.shard_v, np.int64).reshape(len(row.shard_ids), row.dims)
                query, found, score = _best_of_tile(q, np.asarray(row.query_ids), c, np.asarray(row.shard_ids), k)
                yield pd.DataFrame({"query_id": query, "shard": row.shard, "vec_id": found, "score": score})

    vectors, queries = staged(vectors, "vectors"), staged(queries, "query-vectors")
    shard_count, query_count = (max(1, -(-df.count() // rows)) for df, rows in ((vectors, SHARD_ROWS), (queries, QUERY_ROWS)))
    # Every shard gets a copy of each query block, the smaller side, and so a task of its own.
    query_blocks = _blocks(queries, query_count, "query").withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shard_count - 1).cast("long"))))
    # The copies grow with the square of the table, so they are joined by a shuffle and never gathered for a broadcast.
    tiles = _blocks(vectors, shard_count, "shard").join(query_blocks.hint("merge"), ["dims", "shard"])
    lists = tiles.mapInPandas(compare, "query_id long, shard long, vec_id long, score long")

    def merged(lists: DataFrame, *group: str) -> DataFrame:
        best_first = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
        return lists.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)

    lists = merged(lists.withColumn("branch", F.floor(F.sqrt("shard"))), "query_id", "branch").drop("rank")
    return merged(lists, "query_id").select("query_id", "rank", "vec_id", "score")
