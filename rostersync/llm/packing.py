"""Documents packed into fixed-length token sequences, squared counts of gaps kept small.

Each document is encoded and closed with an end token. Documents longer than a
sequence are cut into pieces; all but the first fill a sequence of their own. What is
left is at most one short piece per document. Short pieces are dealt evenly over groups
of bounded size, and each group packs its own, longest first: of the open
sequences with room, a piece goes where the sum over all gap sizes of the squared
number of sequences with that gap becomes smallest. That keeps gaps of many
sizes open, so later pieces find one that they fill exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.llm.bpe import in_batches, shared_vocabulary, vocabulary
from rostersync.session import new_folder

# Documents whose short pieces are packed together; with their ids they take 64 MB at most.
GROUP_DOCUMENTS = 8_000


def sequences(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; lengths lie between 1 and ``size``."""
    number, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    counts = np.zeros(size + 1)  # open sequences by gap
    open_by_gap: list[list[int]] = [[] for _ in range(size + 1)]
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        need = int(lengths[i])
        room = counts[need:]
        gaps = np.flatnonzero(room)
        if len(gaps):
            # Change of the sum of squares, halved; a filled sequence leaves no gap behind.
            change = counts[gaps] - room[gaps] + 1
            if gaps[0] == 0:
                change[0] -= 0.5
            left = int(gaps[np.argmin(change)])
            place = open_by_gap[left + need].pop()
            counts[left + need] -= 1
        else:
            left, place = size - need, used
            used += 1
        number[i], offset[i] = place, size - left - need
        if left:
            open_by_gap[left].append(place)
            counts[left] += 1
    return number, offset


def token_pieces(docs: DataFrame, path: str, size: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's ids and ``end_id``, cut to ``size``."""
    spec = shared_vocabulary(docs, path)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        bpe = vocabulary(spec.value)
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = bpe.encode(text.as_py() or "") + end
                total = len(ids) // 4
                starts = [0, *range((total - 1) % size + 1, total, size)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total])):
                    yield doc, piece, a, b - a, ids[4 * a:4 * b]

    names = ["doc_id", "piece", "start", "length", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: in_batches(cut(batches), names, types),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def pack_documents(docs: DataFrame, path: str, size: int = 2048, end_id: int = 0,
                   keep: dict[str, Column] | None = None) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there.

    ``path`` is a byte-level ``tokenizers`` file. Returns doc_id, piece, start, length,
    what ``keep`` makes of the piece's ``ids`` (by default the ids), sequence_id, offset.
    Pieces fill a sequence without gaps from 0.

    A null text counts as empty and is packed as its end token. Repeated rows are
    packed each; rows with a null doc_id stay; other columns are ignored.
    """
    kept = keep or {"ids": F.col("ids")}
    pieces = token_pieces(docs, path, size, end_id).select(
        "doc_id", "piece", "start", "length", *[c.alias(n) for n, c in kept.items()],
        F.monotonically_increasing_id().alias("row"))
    groups = max(1, -(-docs.count() // GROUP_DOCUMENTS))
    # Written once, for both the full and the short pieces are taken from it.
    folder = new_folder(docs.sparkSession, "pieces")
    pieces.write.parquet(folder)
    pieces = docs.sparkSession.read.schema(pieces.schema).parquet(folder)
    # A full piece is a sequence of its own and needs no place.
    dealt = pieces.withColumn("part", F.when(F.col("length") == size, -1 - F.col("row"))
                              .otherwise(F.pmod("row", F.lit(groups))))
    columns = ["doc_id", "piece", "start", "length", *kept]
    schema = dealt.select(*columns).withColumns(
        {"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema

    def place(part: pa.Table) -> pa.Table:
        number, offset = sequences(part["length"].to_numpy(), size)
        first = part["part"][0].as_py() << 32
        return part.select(columns).append_column("sequence_id", pa.array(first + number)).append_column(
            "offset", pa.array(offset))

    full = dealt.where("part < 0").select(*columns, F.col("part").alias("sequence_id"),
                                          F.lit(0).cast("bigint").alias("offset"))
    return full.unionAll(dealt.where("part >= 0").groupBy("part").applyInArrow(place, schema))
