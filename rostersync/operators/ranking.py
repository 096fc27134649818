"""Ordering operators that never move a whole group, or the whole table, into one task.

A window without ``partitionBy`` sends every row to one partition, and a window
partitioned by a hot key sends that key's rows to one task. Instead:

* :func:`global_positions` sorts with a range partitioner (sampled on the full
  sort key, so a hot key is split over several partitions), counts each
  partition, and adds the count of all earlier partitions to a row's index
  inside its partition.
* :func:`positions_within` derives a 1-based rank inside each group from the
  global position and the group's first position. Rows meet that position by
  key and sorted partition, so a hot key stays spread over its partitions.

"First wins" rules that need no full order (such as the lowest id per login
in admission) use a per-key minimum joined back instead, which adaptive
execution splits when a key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostersync.session import cut_lineage

_PART = "__part"
_LOCAL = "__local"


def _positioned(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with each row's position in ``order`` and its partition of the sorted frame.

    The sorted frame is checkpointed so that its partition counts and its rows
    come from one evaluation, even when executors are lost and recomputed.
    """
    sorted_df = (df.orderBy(*order)
                 .withColumn(_PART, F.spark_partition_id())
                 .withColumn(_LOCAL, F.monotonically_increasing_id()))
    sorted_df = cut_lineage(sorted_df)
    # Index inside the partition: monotonically_increasing_id is (partition << 33) + row index.
    local = F.col(_LOCAL) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    counts = sorted_df.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a window over it is tiny however large the data.
    offsets = counts.select(
        _PART,
        (F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    out = sorted_df.join(F.broadcast(offsets), _PART, "left")
    return out.select(
        *df.columns, _PART,
        (F.coalesce(F.col("__offset"), F.lit(0)) + local + 1).cast("bigint").alias(name))


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in the total order ``order`` (ties in arbitrary order)."""
    return _positioned(df, order, name).drop(_PART)


def positions_within(df: DataFrame, keys: list[str], order: list[Column],
                     name: str = "rank") -> DataFrame:
    """Add a 1-based rank inside each group of ``keys``, in the order ``order``."""
    full = [F.col(k).asc_nulls_last() for k in keys] + list(order)
    ranked = _positioned(df, full, "__pos")
    renamed = [f"__g{i}" for i in range(len(keys))]
    # A key has at most one row here for each sorted partition, so the window stays small.
    firsts = (ranked.groupBy(F.col(_PART).alias("__of"), *[F.col(k).alias(g) for k, g in zip(keys, renamed)])
              .agg(F.min("__pos").alias("__low"))
              .withColumn("__first", F.min("__low").over(Window.partitionBy(*renamed))))
    same = [F.col(k).eqNullSafe(F.col(g)) for k, g in zip(keys, renamed)]
    joined = ranked.join(firsts, [F.col(_PART) == F.col("__of"), *same])
    return joined.select(*df.columns,
                         (F.col("__pos") - F.col("__first") + 1).cast("bigint").alias(name))
