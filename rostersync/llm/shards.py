"""Shards of near-equal size over fixed virtual slots.

Records are hashed into a fixed number of slots, and a small versioned map
says which shard holds each slot. The map is made from the bytes of each slot, the
largest first to the shard with the fewest bytes. When sizes drift or shards are
added, a new version of the map moves as few slots as it takes; records never
need another hash.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.operators.ranking import global_positions
from rostersync.session import cut_lineage

# Slots are a fixed number whatever the data, so sizes by slot always fit on the driver.
SLOTS = 8192
MAP_SCHEMA = "version int, virtual_slot int, shard int, bytes bigint"


def spread(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Shard of each slot: largest slot first, to the shard with the fewest bytes so far."""
    heap = [(0, s) for s in range(shards)]
    out = {}
    for slot in sorted(range(SLOTS), key=lambda s: (-sizes.get(s, 0), s)):
        filled, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (filled + sizes.get(slot, 0), shard))
    return out


def rebalanced(old: dict[int, int], sizes: dict[int, int], shards: int, slack: float = 0.01) -> dict[int, int]:
    """``old`` with slots moved from the fullest to the emptiest shard until all lie within ``slack`` of the mean.

    Slots of shards that are gone move first. A slot moves only if that brings the two shards closer.
    """
    out = dict(old)
    held: dict[int, list[int]] = {s: [] for s in range(shards)}
    filled = dict.fromkeys(range(shards), 0)
    homeless = []
    for slot in sorted(range(SLOTS), key=lambda s: (-sizes.get(s, 0), s)):
        shard = old.get(slot, -1)
        if shard in filled:
            held[shard].append(slot)
            filled[shard] += sizes.get(slot, 0)
        else:
            homeless.append(slot)
    for slot in homeless:
        out[slot] = low = min(filled, key=lambda s: (filled[s], s))
        held[low].append(slot)
        filled[low] += sizes.get(slot, 0)
    mean = sum(filled.values()) / shards
    while True:
        high, low = (f(filled, key=lambda s: (filled[s], s)) for f in (max, min))
        gap = filled[high] - filled[low]
        fits = [s for s in held[high] if 0 < sizes.get(s, 0) < gap]
        if filled[high] <= mean * (1 + slack) and filled[low] >= mean * (1 - slack) or not fits:
            return out
        slot = min(fits, key=lambda s: (abs(gap / 2 - sizes.get(s, 0)), s))
        held[high].remove(slot)
        held[low].append(slot)
        filled[high] -= sizes.get(slot, 0)
        filled[low] += sizes.get(slot, 0)
        out[slot] = low


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot) of every row; a size is the text's UTF-8 bytes and 8 more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        # Rows without an id, or that share one, are told apart by their texts.
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(SLOTS)).cast("int").alias("virtual_slot"))


def slot_sizes(records: DataFrame) -> dict[int, int]:
    return {r[0]: r[1] for r in records.groupBy("virtual_slot").agg(F.sum("size")).collect()}


def write_map(records: DataFrame, folder: str, shards: int) -> DataFrame:
    """Write the next version of the slot map under ``folder`` and return it.

    The first version spreads all slots; later ones edit the version before. Versions
    are only added, so a reader that holds an older one can go on.
    """
    spark = records.sparkSession
    sizes = slot_sizes(records)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    old = read_map(spark, folder).collect() if files.exists(path) else []
    version = old[0].version + 1 if old else 1
    shard = rebalanced({r.virtual_slot: r.shard for r in old}, sizes, shards) if old else spread(sizes, shards)
    rows = [(version, slot, shard[slot], sizes.get(slot, 0)) for slot in range(SLOTS)]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return read_map(spark, folder)


def read_map(spark, folder: str) -> DataFrame:
    """The latest version of the map."""
    every = spark.read.schema(MAP_SCHEMA).parquet(folder)
    return every.join(F.broadcast(every.agg(F.max("version").alias("version"))), "version")


def shard_records(docs: DataFrame, folder: str, shards: int = 24) -> DataFrame:
    """Every row's ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and ``slot``, its place in the shard from 0.

    The map goes to ``folder``. A null text counts as empty; repeated rows and rows with
    a null doc_id get a place each; other columns are ignored.
    """
    records = cut_lineage(measured(docs))
    slots = write_map(records, folder, shards)
    placed = records.join(F.broadcast(slots.select("virtual_slot", "shard")), "virtual_slot")
    ordered = global_positions(placed, [F.col("shard"), F.col("virtual_slot"), F.col("doc_id"), F.col("text_crc32")], "at")
    first = ordered.groupBy("shard").agg(F.min("at").alias("first"))  # one row for each shard
    return ordered.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("at") - F.col("first")).alias("slot"))
