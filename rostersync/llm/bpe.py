"""Byte-pair encoding and decoding that encodes repeated passages once.

Texts are cut into chunks where a rolling hash of the last bytes hits a fixed
pattern, so documents that share a passage share its chunks wherever the passage
stands. A task encodes each chunk once and reuses the ids; they go when it ends. Tokens may span the
join of two chunks, so the ids near a join are not taken from the chunks: the text
from the last sure token border before the join to the first one after it is encoded
again, and where a chunk has no sure border, on through the chunks that follow.

A border is sure before a space that follows a visible ASCII character: no token
of a byte-level vocabulary crosses it, and what stands on one side doesn't
change the tokens on the other.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level vocabularies split a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words (twice as many at most) and chunks whose ids a task remembers.
KEPT_WORDS = 250_000
KEPT_CHUNKS = 50_000
# One place in so many bytes ends a chunk, on average.
CHUNK_BYTES = 256
# Bytes of ids or text in one record batch of results.
BATCH_BYTES = 4 << 20

_SURE = re.compile(rb"[!-~](?= )")
_GAP = re.compile(r"\s ")


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write each byte as one visible character."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _packed(ids: list[int]) -> bytes:
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


class Vocabulary:
    """A byte-level vocabulary; ids are handled as little-endian unsigned 32-bit bytes."""

    def __init__(self, spec: bytes):
        read = json.loads(spec)
        byte = _byte_of_character()
        special = {t["content"]: t["id"] for t in read["added_tokens"]}
        known = {i: bytes(byte[c] for c in token) for token, i in read["model"]["vocab"].items() if token not in special}
        known |= {i: t.encode() for t, i in special.items()}
        self._special = special
        self._tokens = pa.array([known.get(i) for i in range(max(known) + 1)], pa.large_binary())
        self.forget()

    def forget(self) -> None:
        """Drop the ids of words and chunks seen so far."""
        self._words: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._chunks: dict[bytes, tuple | None] = {}

    @cached_property
    def _bpe(self) -> tiktoken.Encoding:
        """Only made where texts are encoded."""
        special = set(self._special.values())
        ranks = {t: i for i, t in enumerate(self._tokens.to_pylist()) if t is not None and i not in special}
        return tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=self._special)

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.array([(t or b"").startswith(b" ") for t in self._tokens.to_pylist()])

    def _learn(self, words: set[str]) -> None:
        """Encode words, each after a space, in one call; only the first token of each starts with one."""
        again = words & self._older.keys()
        self._words.update((w, self._older[w]) for w in again)
        fresh = list(words - again)
        if fresh:
            ids = np.array(self._bpe.encode_ordinary(" " + " ".join(fresh)), "<u4")
            ends = [*(4 * np.flatnonzero(self._starts[ids])).tolist(), 4 * len(ids)]
            packed = ids.tobytes()
            self._words.update((w, packed[a:b]) for w, a, b in zip(fresh, ends, ends[1:]))

    def encode(self, text: str) -> bytes:
        """Ids of a text, put together from those of its words."""
        if any(s in text for s in self._special):
            return _packed(self._bpe.encode(text, allowed_special="all"))
        if _GAP.search(text):  # a space after white space need not start a token
            return _packed(self._bpe.encode_ordinary(text))
        first, *rest = text.split(" ")
        last = b""
        if rest and (not rest[-1] or rest[-1][-1].isspace()):  # must not come before another word
            last = _packed(self._bpe.encode_ordinary(" " + rest.pop()))
        if len(self._words) > KEPT_WORDS:
            self._words, self._older = {}, self._words
        known = list(map(self._words.get, rest))
        if None in known:
            self._learn({w for w, k in zip(rest, known) if k is None})
            known = map(self._words.__getitem__, rest)
        return (_packed(self._bpe.encode_ordinary(first)) if first else b"") + b"".join(known) + last

    def _open(self, chunk: bytes) -> tuple[bytes, bytes, bytes] | None:
        """Bytes before the first sure border, ids up to the last, bytes after it; None without two."""
        first = _SURE.search(chunk)
        if not first:
            return None
        last = chunk.rfind(b" ")
        while not 33 <= chunk[last - 1] <= 126:
            last = chunk.rfind(b" ", 0, last)
        return chunk[:first.end()], self.encode(chunk[first.end():last].decode()), chunk[last:]

    def encode_chunked(self, text: bytes) -> bytes:
        """The same ids as :meth:`encode`, with chunks seen lately reused."""
        ids, join, start = [], b"", 0
        for end in chunk_ends(text):
            chunk = text[start:end]
            start = end
            if chunk not in self._chunks:
                if len(self._chunks) > KEPT_CHUNKS:
                    self._chunks.clear()
                self._chunks[chunk] = self._open(chunk)
            known = self._chunks[chunk]
            if known is None:
                join += chunk
            else:
                head, inner, tail = known
                ids += [self.encode((join + head).decode()), inner]
                join = tail
        return b"".join([*ids, self.encode(join.decode())])

    def decode(self, ids: bytes) -> str:
        tokens = self._tokens.take(pa.array(np.frombuffer(ids, "<u4")))
        if tokens.null_count:
            raise KeyError("an id that the vocabulary lacks")
        _, ends, data = tokens.buffers()  # the tokens' bytes stand one after another
        return data.to_pybytes()[:np.frombuffer(ends, np.int64)[len(tokens)]].decode(errors="replace") if len(tokens) else ""


def chunk_ends(text: bytes) -> list[int]:
    """Where chunks end: the hash of the last 32 bytes picks the places, moved to whole characters."""
    data = np.frombuffer(text, np.uint8)
    mixed = (data.astype(np.uint32) + np.uint32(1)) * np.uint32(2654435761)
    for step in (1, 2, 4, 8, 16):
        later = mixed[step:] + (mixed[:-step] << np.uint32(step)) if len(mixed) > step else mixed[:0]
        mixed = np.concatenate([mixed[:step], later])
    ends = np.flatnonzero(mixed >> np.uint32(8) & np.uint32(CHUNK_BYTES - 1) == 0) + 1
    ends = [int(e) for e in ends if e < len(data) and data[e] & 0xC0 != 0x80]
    return [*ends, len(data)] if len(data) else []


@lru_cache(maxsize=2)
def vocabulary(spec: bytes) -> Vocabulary:
    """Kept between the tasks of one Python process."""
    return Vocabulary(spec)


def shared_vocabulary(df: DataFrame, path: str):
    """The vocabulary file at ``path`` on the driver, sent once to each executor."""
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def in_batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size from rows of numbers, texts and bytes."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, (str, bytes))) + 64
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of every row's whole text.

    ``path`` is a byte-level ``tokenizers`` file. Special tokens written out in a
    text get their own ids; none are added. A null text counts as empty. Repeated
    rows and rows with a null doc_id stay; other columns are ignored.
    """
    spec = shared_vocabulary(docs, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(spec.value)
        rows = ((i, bpe.encode_chunked(t.as_py() or b""))
                for b in batches for i, t in zip(b.column(0).to_pylist(), b.column(1)))
        try:
            yield from in_batches(rows, ["doc_id", "ids"], [pa.int64(), pa.binary()])
        finally:  # the process may decode next
            bpe.forget()

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, "doc_id bigint, ids binary")


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` they stand for, special tokens written out."""
    spec = shared_vocabulary(encoded, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(spec.value)
        rows = ((i, ids, bpe.decode(ids or b""))
                for b in batches for i, ids in zip(b.column(0).to_pylist(), (x.as_py() for x in b.column(1))))
        return in_batches(rows, ["doc_id", "ids", "text"], [pa.int64(), pa.binary(), pa.string()])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, text string")
