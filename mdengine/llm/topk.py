"""Exact search for the vectors with the largest inner products.

Each vector is summed up at several resolutions: the mean and the deviation of
its components within segments, few long ones first, many short ones later.
Within a segment, an inner product is at most the product of the means times
the length, plus the product of the deviations.  These bounds rule out nearly
all candidates from coarse to fine; only for the survivors is the product
computed.  (For vectors of equal length, a bound from above on the product is
a bound from below on the distance.)

Queries and candidates meet block by block, so the work is spread evenly and
no task holds more than one block of each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUERY_BLOCK = 8192
CANDIDATE_BLOCK = 4096
TILE = 64
PAIRS = 32_768
SEGMENTS = (4, 16, 32)
EXACT = float(1 << 53)


def segment_features(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Features whose inner product is never below that of the vectors themselves."""
    columns = []
    for part in np.array_split(vectors, min(segments, vectors.shape[1]), axis=1):
        mean = part.mean(axis=1)
        columns += [mean * math.sqrt(part.shape[1]), np.linalg.norm(part - mean[:, None], axis=1)]
    return np.stack(columns, axis=1)


def _order(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _products(a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of rows ``i`` of ``a`` with rows ``j`` of ``b``, some at a time."""
    parts = [np.einsum("nd,nd->n", a[i[k:k + PAIRS]], b[j[k:k + PAIRS]]) for k in range(0, len(i), PAIRS)]
    return np.concatenate([np.empty(0, a.dtype), *parts])


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the ids and scores of its ``k`` best candidates of this block, itself apart."""
    if not queries.shape[1]:
        scores = np.zeros((len(queries), len(ids)), np.int64)
        return [(q, ids[best], scores[i][best]) for i, q in enumerate(query_ids)
                if len(best := np.array([j for j in _order(scores[i], ids, k + 1) if ids[j] != q][:k], int))]
    floats, wanted = vectors.astype(np.float64), queries.astype(np.float64)
    # Sums of products under 2**53 are exact in floating point; larger ones take integers.
    small = np.abs(floats).max() * np.abs(wanted).max() * vectors.shape[1] < EXACT
    coarse, fine = ([segment_features(side, s) for s in SEGMENTS] for side in (wanted, floats))
    found = []
    for first in range(0, len(queries), TILE):
        rows = slice(first, first + TILE)
        bound = coarse[0][rows] @ fine[0].T
        bound[query_ids[rows, None] == ids[None, :]] = -np.inf
        # Exact scores of the most promising candidates give the score to beat.
        count = min(k, len(ids))
        lead = np.argpartition(-bound, count - 1, axis=1)[:, :count]
        beat = np.einsum("qd,qcd->qc", wanted[rows], floats[lead])
        beat[np.isneginf(np.take_along_axis(bound, lead, axis=1))] = -np.inf
        beat = beat.min(axis=1) if count == k else np.full(len(beat), -np.inf)
        slack = 1e-9 * (1 + np.abs(coarse[0][rows]).max() * np.abs(fine[0]).max() * fine[0].shape[1])
        possible = (bound >= beat[:, None] - slack) & ~np.isneginf(bound)
        for level in range(1, len(SEGMENTS)):
            left = np.flatnonzero(possible.any(axis=0))
            possible[:, left] &= coarse[level][rows] @ fine[level][left].T >= beat[:, None] - slack
        q, c = np.nonzero(possible)
        if small:
            scores = _products(wanted[rows], q, floats, c).astype(np.int64)
        else:
            scores = _products(queries[rows], q, vectors, c)
        cuts = np.searchsorted(q, np.arange(len(beat) + 1))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                best = _order(scores[a:b], ids[c[a:b]], k)
                found.append((query_ids[first + i], ids[c[a:b]][best], scores[a:b][best]))
    return found


def _matrix(table: pa.Table) -> np.ndarray:
    values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(table.num_rows, -1)


def _search(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and candidates.num_rows:
            found = search_block(queries.column("id").to_numpy(), _matrix(queries),
                                 candidates.column("id").to_numpy(), _matrix(candidates), k)
        sizes = [len(ids) for _, ids, _ in found]
        join = lambda parts: np.concatenate([np.empty(0, np.int64), *parts])
        return pa.table({"query_id": np.repeat(np.array([q for q, _, _ in found], np.int64), sizes),
                         "id": join([ids for _, ids, _ in found]), "score": join([s for _, _, s in found])})
    return run


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int, id_col: str = "vec_id",
                       vector_col: str = "vector") -> DataFrame:
    """For each query, the ``k`` candidates of another id with the largest inner product.

    Ids and components are integers (``bigint``, ``array<bigint>``); products must
    fit 64 bits.  Returns ``query_id, rank`` (from 1), ``id, score``, ties going to
    the smaller id; a query with fewer candidates gets all of them.  Rows with a
    null id, a null vector or a null component take no part.  A query meets only
    candidates with as many components as its own.  A repeated candidate
    appears as often as it is there; queries must not repeat an id.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).filter(
            F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))

    def block(count: int, size: int) -> tuple[Column, int]:
        blocks = max(1, math.ceil(count / size))
        return F.pmod(F.xxhash64("id", F.monotonically_increasing_id() * 0), F.lit(blocks)), blocks

    queries, candidates = usable(queries), usable(candidates)
    query_block, query_blocks = block(queries.count(), QUERY_BLOCK)
    candidate_block, candidate_blocks = block(candidates.count(), CANDIDATE_BLOCK)
    spread = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))
    keys = ["size", "query_block", "candidate_block"]
    left = (queries.withColumn("size", F.size("vector")).withColumn("query_block", query_block)
            .withColumn("candidate_block", spread(candidate_blocks)))
    right = (candidates.withColumn("size", F.size("vector")).withColumn("candidate_block", candidate_block)
             .withColumn("query_block", spread(query_blocks)))
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _search(k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
