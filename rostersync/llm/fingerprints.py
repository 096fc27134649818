"""Document fingerprints by weighted term votes, and search within a Hamming radius.

Each term is hashed to 128 bits and votes on every one of them with its weight; a bit is set
if more than half of the weight wants it. Similar texts get fingerprints that differ in few bits.

For a search within ``radius`` bits, fingerprints are cut into ``radius + 1`` blocks, and one
table for each block leads from its value to the fingerprints that have it. Two fingerprints
within the radius agree on at least one block, so looking up a query's blocks finds
all of them. Everything is made of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.session import cut_lineage

BITS = 128
# Longer words say more about a text than short ones, which most texts share.
SHORT, LONG_WEIGHT = 4, 8
_LANES = (1 << 32) + 1


def _votes(term: Column, weight: Column) -> dict[str, Column]:
    """Sums of votes; each holds those on two bits, 32 bits apart, in its halves."""
    out = {"weight": F.sum(weight)}
    for half in (0, 1):
        hashed = F.xxhash64(term, F.lit(half))
        for bit in range(32):
            out[f"v{half}_{bit}"] = F.sum(F.shiftrightunsigned(hashed, bit).bitwiseAND(F.lit(_LANES)) * weight)
    return out


def _majority(half: int) -> Column:
    """64 bits from the sums of votes."""
    out = F.lit(0).cast("bigint")
    for bit in range(32):
        votes = F.col(f"v{half}_{bit}")
        low, high = votes.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(votes, 32)
        for place, ones in ((bit, low), (bit + 32, high)):
            out = out.bitwiseOR(F.when(2 * ones > F.col("weight"), F.shiftleft(F.lit(1).cast("bigint"), place)).otherwise(F.lit(0).cast("bigint")))
    return out


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` with the fingerprint of ``text`` as two numbers, ``high`` and ``low``.

    ``keys`` tell the rows apart. Words end at ASCII white space. Texts without words have fingerprint zero.
    """
    words = texts.select(*keys, F.explode(F.split("text", "[\\x20\\x09-\\x0D]+")).alias("word"))
    size = F.length("word")
    weight = F.when(size > SHORT, LONG_WEIGHT).when(size > 0, 1).otherwise(0).cast("bigint")
    votes = words.groupBy(*keys).agg(*[c.alias(n) for n, c in _votes(F.col("word"), weight).items()])
    return votes.select(*keys, _majority(0).alias("high"), _majority(1).alias("low"))


def as_hex(high: Column, low: Column) -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(x), 16, "0") for x in (high, low)]))


def differing(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Hamming distance of two fingerprints."""
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def count_within(queries: DataFrame, known: DataFrame, radius: int = 3) -> DataFrame:
    """(high, low, near): for each fingerprint of ``queries``, how many rows of ``known`` lie within ``radius`` bits."""
    cuts = [BITS // 4 * i // (radius + 1) for i in range(radius + 2)]
    blocks = F.array(*[F.substring(as_hex(F.col("high"), F.col("low")), a + 1, b - a) for a, b in zip(cuts, cuts[1:])])
    asked = queries.select("high", "low").distinct().withColumn("blocks", blocks)
    # Equal fingerprints are looked up as one.
    table = known.groupBy("high", "low").agg(F.count(F.lit(1)).alias("copies")).withColumn("blocks", blocks).select(
        F.col("high").alias("h"), F.col("low").alias("l"), "copies", F.col("blocks").alias("b"),
        F.posexplode("blocks").alias("at", "value"))
    found = asked.select("*", F.posexplode("blocks").alias("at", "value")).join(table, ["at", "value"])
    # A pair that agrees on several blocks counts on the first.
    first = F.array_position(F.zip_with("blocks", "b", lambda x, y: x == y), True) == F.col("at") + 1
    close = differing((F.col("high"), F.col("low")), (F.col("h"), F.col("l"))) <= radius
    return found.where(close & first).groupBy("high", "low").agg(F.sum("copies").alias("near"))


def compare_copies(pairs: DataFrame, asks: Column, radius: int = 3) -> DataFrame:
    """Fingerprint every text and a changed copy of it, and tell how alike it is to that copy and to another document.

    ``pairs`` has ``row`` (a number of its own for each), ``doc_id``, ``text``, ``edited`` (the copy) and ``next_row``,
    the ``row`` of the other document. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, the share of equal bits with the copy (``near_edited``) and with the other document
    (``near_next``), and, where ``asks`` (a test of doc_id) holds, how many other documents lie within ``radius``
    bits (``near_documents``).

    Texts must not be NULL. Without another document, ``near_next`` compares with an empty fingerprint. Repeated rows stay.
    """
    pairs = pairs.withColumn("n_chars", F.length("text").cast("bigint"))
    both = pairs.select("row", "doc_id", "next_row", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        F.posexplode(F.array("text", "edited")).alias("copy", "text"))
    keys = ["row", "doc_id", "next_row", "n_chars", "edited_sha256"]
    marked = fingerprints(both, [*keys, "copy"])
    own, other = F.col("copy") == 0, F.col("copy") == 1
    marked = cut_lineage(marked.groupBy(*keys).agg(
        *[F.max(F.when(which, F.col(part))).alias(prefix + part)
          for which, prefix in ((own, ""), (other, "edited_")) for part in ("high", "low")]))
    following = marked.select(F.col("row").alias("next_row"), F.col("high").alias("next_high"), F.col("low").alias("next_low"))
    near = count_within(marked.where(asks), marked, radius)
    found = marked.join(following, "next_row", "left").join(near, ["high", "low"], "left")
    mine = F.col("high"), F.col("low")

    def likeness(prefix: str) -> Column:
        other = [F.coalesce(prefix + part, F.lit(0)) for part in ("high", "low")]
        return 1 - differing(mine, tuple(other)) / BITS

    return found.select(
        "doc_id", "n_chars", "edited_sha256", as_hex(*mine).alias("fingerprint"),
        as_hex(F.col("edited_high"), F.col("edited_low")).alias("edited_fingerprint"),
        likeness("edited_").alias("near_edited"), likeness("next_").alias("near_next"),
        F.when(asks, F.col("near") - 1).alias("near_documents"))
