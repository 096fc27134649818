"""Exact highest inner products, bounded by segment means and deviations from coarse to fine.

A vector is cut into segments, and each is described by its mean and its deviation
from the mean. Two vectors' distance is at least that of these descriptions; put in
terms of the inner product, a segment adds at most ``size * mean * mean + deviation *
deviation``. A few candidates with high bounds set each query's limit. Candidates
whose bound lies below it are dropped on few segments, then on more, and only those
left are multiplied out.

Queries and candidates meet in blocks: every task holds one block of each, and keeps
the best of its block for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one block of queries and of candidates.
QUERY_ROWS, CANDIDATE_ROWS = 2_000, 20_000
# Queries whose bounds are held at once.
AT_ONCE = 32
# Segments for each level of bounds.
LEVELS = (4, 16)


def described(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations by segment; products of two rows bound that of the vectors."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    root = np.sqrt([p.shape[1] for p in parts])
    return np.concatenate([np.stack([p.mean(axis=1) for p in parts], axis=1) * root,
                           np.stack([p.std(axis=1) for p in parts], axis=1) * root], axis=1)


def best_of_block(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int
                  ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, ids, scores) of each query's ``k`` best rows, ties to the smaller id; ``own`` ids are left out."""
    coarse, *finer = [(described(queries, n), described(vectors, n)) for n in LEVELS]
    for q in range(len(queries)):
        if q % AT_ONCE == 0:
            bounds = coarse[0][q:q + AT_ONCE] @ coarse[1].T
        bound = bounds[q % AT_ONCE]
        slack = 1e-6 * (1 + np.abs(bound).max())  # for rounding
        bound[ids == own[q]] = -np.inf
        left = np.flatnonzero(bound > -np.inf)
        if len(left) > k:
            likely = np.argpartition(bound, len(bound) - k)[-k:]
            limit = (vectors[likely] @ queries[q]).min()
            left = left[bound[left] >= limit - slack]
            for mine, theirs in finer:
                left = left[theirs[left] @ mine[q] >= limit - slack]
        scores = vectors[left] @ queries[q]
        order = np.lexsort((ids[left], -scores))[:k]
        yield q, ids[left][order], scores[order]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """Each query's ``k`` highest inner products over all other rows: query_id, rank, vec_id, score.

    ``vectors`` holds ``vec_id`` and ``embedding``; a component ``x`` counts as
    ``floor(scale * x)``. Ties go to the smaller vec_id. Rows with a null id, a null or
    empty vector, or a null or non-finite component take no part, and vectors of
    different lengths don't meet. A row that repeats another one's vec_id counts as the
    same vector's copy: it is a candidate for all ids but its own.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = vectors.select("vec_id", "embedding", is_query.alias("asks")).where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = usable.select("vec_id", whole.alias("v"), F.size("embedding").alias("dims"), "asks")
    counted = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("asks"), 1))).first()
    blocks, query_blocks = -(-counted[0] // CANDIDATE_ROWS) or 1, -(-counted[1] // QUERY_ROWS) or 1
    at = F.xxhash64("vec_id")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))

    queries = rows.where("asks").select(
        F.pmod(at, F.lit(query_blocks)).alias("qb"), each(blocks).alias("cb"), "dims", "vec_id", "v")
    candidates = rows.select(
        each(query_blocks).alias("qb"), F.pmod(at, F.lit(blocks)).alias("cb"), "dims", "vec_id", "v")

    def best(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(found):
            own, ids = asked.vec_id.to_numpy(), found.vec_id.to_numpy()
            for q, near, scores in best_of_block(np.stack(asked.v), ids, np.stack(found.v), own, k):
                out.append(pd.DataFrame({"query_id": own[q], "vec_id": near, "score": scores.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    keys = ["qb", "cb", "dims"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(
        best, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
