"""Names that differ by few letters, found without comparing every name with every other.

Two names match when turning one into the other takes at most one edit for every ten letters of the longer one. So
matching names have something in common that depends on their length, and only names that share it are compared:

* below 20 letters (one edit): the name itself, or the name without one of its letters;
* below 40 letters (two or three edits): their first third but for one letter, or else the rest, for which at most one
  edit is left. Given names and patronymics repeat, so the rest takes in letters of the surname;
* beyond: one of the seven-letter blocks of the one name, at any place of the other. There are more blocks than edits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS_PER_EDIT = 10
BLOCK = 7
# Shortest names that can match one of 20, 30 and 40 letters.
NEAR_20, NEAR_30, NEAR_40 = 18, 27, 36


def _without_one(text: Column, size: Column) -> Column:
    """The first ``size`` letters of ``text`` with each of them left out in turn."""
    return F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, size - i)))


def _tagged(tag: str, size: Column, texts: Column) -> Column:
    return F.transform(texts, lambda t: F.concat(F.lit(tag), size.cast("string"), F.lit(":"), t))


def _thirds(name: Column, edits: int, reach: int) -> Column:
    """Keys of a name cut as its partner would be, whose length differs by up to ``reach``."""
    length, backwards = F.length(name), F.reverse(name)
    lengths = F.sequence(length - reach, length + reach)

    def keys(sizes: Column, one: Callable[[Column], Column]) -> Column:
        return F.flatten(F.transform(F.array_distinct(sizes), one))

    def rest(size: Column) -> Column:
        return _tagged(f"rest{edits}-", size, _without_one(backwards, size) if edits > 2 else F.array(backwards.substr(F.lit(1), size)))

    first = F.transform(lengths, lambda n: F.floor(n / 3).cast("int"))
    return F.concat(keys(first, lambda size: _tagged(f"first{edits}-", size, _without_one(name, size))),
                    keys(F.transform(lengths, lambda n: (n - F.floor(n / 3)).cast("int")), rest))


def _keys(name: Column, cut: bool) -> Column:
    """What a name of fewer than 40 letters shares with its matches; of two names that meet, one is ``cut`` by its own length."""
    length, none = F.length(name), F.array().cast("array<string>")
    parts = [F.array(F.concat(F.lit("name:"), name)),
             F.when(length < 20, _tagged("short", F.lit(""), F.concat(F.array(name), _without_one(name, length)))).otherwise(none),
             F.when(length.between(NEAR_20, 29), _thirds(name, 2, 0 if cut else 2)).otherwise(none),
             F.when(length.between(NEAR_30, 39), _thirds(name, 3, 0 if cut else 3)).otherwise(none)]
    return F.array_distinct(F.concat(*parts))


def _blocks(name: Column, cut: bool) -> Column:
    """Seven letters each: blocks side by side of the name that is ``cut``, those at every place of the other."""
    last = F.length(name) - BLOCK + 1
    return F.array_distinct(F.transform(F.sequence(F.lit(1), last, F.lit(BLOCK if cut else 1)), lambda i: name.substr(i, F.lit(BLOCK))))


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """``(left_name, right_name, distance)`` of all matching names, each pair once.

    Both inputs have a column ``name``. NULL and empty names match nothing, repeated ones count once. ``distance`` is
    the least number of letters to insert, delete or replace.
    """
    a = left.where(F.col("name") != "").select(F.col("name").alias("left_name")).distinct()
    b = right.where(F.col("name") != "").select(F.col("name").alias("right_name")).distinct()
    allowed = F.floor(F.greatest(F.length("left_name"), F.length("right_name")) / LETTERS_PER_EDIT).cast("int")
    distance = F.call_function("levenshtein", F.col("left_name"), F.col("right_name"), allowed)  # -1 beyond the limit

    # Compared within the join, so that names which only share a key never leave it.
    usual = (a.where(F.length("left_name") < 40).select("left_name", F.explode(_keys(F.col("left_name"), True)).alias("left_key"))
             .join(b.where(F.length("right_name") < 40).select("right_name", F.explode(_keys(F.col("right_name"), False)).alias("right_key")),
                   (F.col("left_key") == F.col("right_key")) & (distance >= 0))
             .select("left_name", "right_name").distinct())
    # Blocks of a long name travel with its hash, not with the name.
    long_a = a.where(F.length("left_name") >= NEAR_40).withColumn("left_hash", F.sha2("left_name", 256))
    long_b = b.where(F.length("right_name") >= NEAR_40).withColumn("right_hash", F.sha2("right_name", 256))
    long = (long_a.select("left_hash", F.explode(_blocks(F.col("left_name"), True)).alias("block"))
            .join(long_b.select("right_hash", F.explode(_blocks(F.col("right_name"), False)).alias("block")), "block")
            .select("left_hash", "right_hash").distinct()
            .join(long_a, "left_hash").join(long_b, "right_hash").where(distance >= 0)
            .select("left_name", "right_name"))
    return usual.union(long).distinct().select("left_name", "right_name", distance.alias("distance"))
