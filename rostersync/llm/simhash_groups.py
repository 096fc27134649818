"""Near-duplicate documents: fingerprints of word shingles that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.llm.components import components
from rostersync.llm.gray_index import links_within
from rostersync.session import cut_lineage

SEED = 42
# Shingles hashed at once, so that a very long text takes no more memory.
HASHES = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Majority bits of the hashes of all word shingles; 0 for a text without words.

    Letters A-Z are lower-cased and words end at ASCII white space; fewer words than
    ``shingle`` make one shingle. A bit is set if more than half of the hashes have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = (digest(join(s), SEED) for s in zip(*(islice(words, i, None) for i in range(size))))
    ones, total = np.zeros(64, np.int64), len(words) - size + 1
    for _ in range(0, total, HASHES):
        part = np.fromiter(islice(hashes, HASHES), dtype=">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(2)], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(found.view(np.int64))], ["doc_id", "text_key", "fp"])


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its fingerprint and its group.

    Fingerprints at most ``max_bits`` apart are linked, and groups follow links
    of any length. Returns ``doc_id``, ``text_key`` (hash of the text, which tells
    rows with the same id apart), ``fingerprint`` (16 hex digits), ``component_id``
    (smallest doc_id of the group) and ``group_key`` (one value per group).

    A null text counts as empty, and all texts without words share fingerprint
    zero. Repeated rows stay. A null doc_id is kept and never names a group,
    unless no row of the group has an id. Other columns are ignored.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    marked = cut_lineage(rows.mapInArrow(lambda b: _fingerprints(b, shingle),
                                         "doc_id bigint, text_key bigint, fp bigint"))
    distinct = cut_lineage(marked.groupBy("fp").agg(F.min("doc_id").alias("low")))
    roots = components(links_within(distinct, max_bits))
    placed = (distinct.join(roots, distinct.fp == roots.node, "left")
              .select("fp", "low", F.coalesce("root", "fp").alias("group_key")))
    lowest = placed.groupBy("group_key").agg(F.min("low").alias("component_id"))
    groups = cut_lineage(placed.join(lowest, "group_key").select("fp", "group_key", "component_id"))
    return marked.join(groups, "fp").select(
        "doc_id", "text_key", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id", "group_key")


def one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one of the smallest doc_id.

    All columns stay as they are. Of several rows with that id, one is kept.
    """
    groups = simhash_groups(docs, shingle, max_bits)
    # A null id sorts last, so a group keeps such a row only if it has no other.
    first = groups.groupBy("group_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("n"), "doc_id", "text_key")).alias("r"))
    kept = first.select(F.coalesce("r.doc_id", F.lit(-1)).alias("__id"),
                        F.xxhash64("r.doc_id", "r.text_key").alias("__key"))
    keyed = docs.withColumns({"__id": F.coalesce("doc_id", F.lit(-1)).cast("bigint"),
                              "__key": F.xxhash64("doc_id", F.xxhash64("text"))})
    return (keyed.join(kept, ["__id", "__key"], "left_semi").dropDuplicates(["__id", "__key"])
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
