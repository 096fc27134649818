"""All pairs of fingerprints within a few bits, by a hierarchical index in Gray order.

Fingerprints that follow each other in Gray order differ in few bits. The index
sorts by Gray rank and puts a node over each run of neighbours: the node holds
the bits on which the whole run agrees, as a mask and a pattern. A search walks
down from the top, adds up the differences on the bits that each node settles
anew, and drops the whole run once the sum passes the limit.

The top of the hierarchy is spread over tasks by masked patterns too. Two
fingerprints at most ``d`` bits apart agree on at least one of ``d + 1`` parts
of their bits, so each goes to ``d + 1`` groups, one per part, named by the part's
mask and pattern. A group of more than ``GROUP_ROWS`` fingerprints is split in the
same way on the bits on which it differs, as often as needed. Distinct fingerprints
that share all settled bits are at most two to the power of the free bits, so
every group gets small in the end, however alike the fingerprints are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.session import cut_lineage

BITS = 64
# Most fingerprints that one group may hold before it is split on further bits.
GROUP_ROWS = 2048
# Runs under one index node.
FANOUT = 8
# Rows searched at once; whole groups only.
SEARCH_ROWS = 1 << 15


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _parts(settled: int, parts: int) -> list[int]:
    """The masks reached from ``settled`` by adding one of ``parts`` shares of the other bits."""
    free = [b for b in range(BITS - 1, -1, -1) if not settled >> b & 1]
    return [settled | sum(1 << int(b) for b in share) for share in np.array_split(free, parts) if len(share)]


def _finer(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """(mask, pattern, finer) from (mask, pattern, every, some): bits on which a group agrees are settled already."""
    for batch in batches:
        rows = [(m, p, _signed(f)) for m, p, every, some in zip(*(c.to_pylist() for c in batch.columns))
                for f in _parts(~(every ^ some) % (1 << BITS), parts)]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["mask", "pattern", "finer"])


def deal(fingerprints: DataFrame, max_bits: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(fp, mask, pattern): every fingerprint in each group it may share with a neighbour.

    A large group is split on the bits on which its members differ. ``group_rows`` is at
    least two to the power of ``max_bits + 1``, so that enough of them are left.
    """
    first = F.array(*[F.lit(_signed(m)) for m in _parts(0, max_bits + 1)])
    rows = fingerprints.select("fp", F.explode(first).alias("mask"))
    out = None
    while True:
        rows = cut_lineage(rows.select("fp", "mask", F.col("fp").bitwiseAND(F.col("mask")).alias("pattern")))
        large = cut_lineage(rows.groupBy("mask", "pattern").agg(
            F.count(F.lit(1)).alias("n"), F.bit_and("fp").alias("every"), F.bit_or("fp").alias("some"))
            .where(F.col("n") > group_rows).drop("n"))
        small = rows.join(large, ["mask", "pattern"], "left_anti").select("fp", "mask", "pattern")
        out = small if out is None else out.unionAll(small)
        if large.isEmpty():
            return out
        finer = large.mapInArrow(lambda b: _finer(b, max_bits + 1), "mask bigint, pattern bigint, finer bigint")
        rows = rows.join(finer, ["mask", "pattern"]).select("fp", F.col("finer").alias("mask"))


def gray_rank(fp: np.ndarray) -> np.ndarray:
    """Place of each code in the binary-reflected Gray sequence."""
    rank = fp.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(group: np.ndarray, fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i < j) within ``max_bits``; rows sorted by group, then Gray rank."""
    # Levels from the fingerprints up: first row, end row, mask and pattern of each node.
    start = np.arange(len(fp))
    levels = [(start, start + 1, np.full(len(fp), ~np.uint64(0)), fp)]
    own = group
    while True:
        first, end, mask, pattern = levels[-1]
        new = np.r_[True, own[1:] != own[:-1]]
        runs = np.flatnonzero(new)
        within = np.arange(len(own)) - np.repeat(runs, np.diff(np.r_[runs, len(own)]))
        heads = np.flatnonzero(within % FANOUT == 0)
        if len(heads) == len(own):
            break
        differ = np.bitwise_or.reduceat(pattern ^ np.repeat(pattern[heads], np.diff(np.r_[heads, len(own)])), heads)
        shared = np.bitwise_and.reduceat(mask, heads) & ~differ
        levels.append((first[heads], end[np.r_[heads[1:], len(own)] - 1], shared, pattern[heads] & shared))
        own = own[heads]
    # Search every fingerprint from its group's top node downwards.
    sizes = np.diff(np.r_[np.flatnonzero(np.r_[True, group[1:] != group[:-1]]), len(group)])
    query, node = np.arange(len(fp)), np.repeat(np.arange(len(own)), sizes)
    sums = np.bitwise_count((fp ^ levels[-1][3][node]) & levels[-1][2][node])
    for depth in range(len(levels) - 1, -1, -1):
        first, end, mask, pattern = levels[depth]
        keep = (sums <= max_bits) & (end[node] - 1 > query)
        query, node, sums = query[keep], node[keep], sums[keep]
        if not depth:
            break
        below = levels[depth - 1]
        low = np.searchsorted(below[0], first[node])
        count = np.searchsorted(below[0], end[node]) - low
        parent = np.repeat(np.arange(len(node)), count)
        child = np.arange(len(parent)) - np.repeat(np.cumsum(count) - count, count) + low[parent]
        settled = below[2][child] & ~mask[node[parent]]
        query = query[parent]
        sums = sums[parent] + np.bitwise_count((fp[query] ^ below[3][child]) & settled)
        node = child
    return query, node


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row reachable from each of ``n`` rows over the pairs (a, b)."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(root, before):
            break
    return root


def _search(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    def found(part: np.ndarray) -> pa.RecordBatch:
        fp = part[:, 0].view(np.uint64)
        new = np.r_[True, (part[1:, 1:] != part[:-1, 1:]).any(axis=1)]
        group = np.cumsum(new)
        order = np.lexsort((gray_rank(fp), group))
        fp = np.ascontiguousarray(fp[order])
        root = _forest(len(fp), *close_pairs(group, fp, max_bits))
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays(
            [pa.array(fp[linked].view(np.int64)), pa.array(fp[root[linked]].view(np.int64))], ["a", "b"])

    held: list[np.ndarray] = []
    rows = 0
    for batch in batches:
        held.append(np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1))
        rows += batch.num_rows
        if rows >= SEARCH_ROWS:
            part = np.concatenate(held)
            # The last group may go on in the next batch.
            last = np.flatnonzero((part[:, 1:] != part[-1, 1:]).any(axis=1))
            cut = last[-1] + 1 if len(last) else 0
            if cut:
                yield found(np.ascontiguousarray(part[:cut]))
            held, rows = [part[cut:]], len(part) - cut
    if rows:
        yield found(np.ascontiguousarray(np.concatenate(held)))


def links_within(fingerprints: DataFrame, max_bits: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Edges (a, b) that join all fingerprints linked within ``max_bits``.

    ``fingerprints`` has distinct non-null ``fp`` (bigint). Inside a group the
    pairs found are reduced to a spanning star, so no more edges come out than
    fingerprints went in; reachability is that of all pairs.
    """
    dealt = deal(fingerprints, max_bits, group_rows)
    return (dealt.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
            .mapInArrow(lambda batches: _search(batches, max_bits), "a bigint, b bigint"))
