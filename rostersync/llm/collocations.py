"""Phrases whose words stand together more often than apart, per language.

Each word starts one window of three words, padded where its piece of text ends. Only these longest windows are
counted. ROLLUP then sums them over shorter and shorter prefixes, which gives the count of every pair, word and
language: a phrase occurs as often as windows start with it. Texts are split once and counted in passes, each over
the windows whose first word falls to it, so that a pass needs its share of the disk only.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostersync.session import shuffles_removed
from rostersync.session import new_folder

BREAKS = r"[.,;:!?\n\x0B\f\r]"
WORDS = ("w1", "w2", "w3")
UNKNOWN = "und"


def split_words(docs: DataFrame) -> DataFrame:
    """``(lang, words)`` of each piece of text between breaks, A-Z in lower case."""
    pieces = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.explode(F.split("text", BREAKS)).alias("piece"))
    # In plain ASCII this is what lower() does, many times faster.
    lowered = F.when(F.length("piece") == F.octet_length("piece"), F.lower("piece")).otherwise(
        F.translate("piece", string.ascii_uppercase, string.ascii_lowercase))
    words = F.array_remove(F.split(F.replace(lowered, F.lit("\t"), F.lit(" ")), " "), "")
    return pieces.select("lang", words.alias("words")).where(F.size("words") > 0)


def windows(words: DataFrame) -> DataFrame:
    """``(lang, w1, w2, w3)`` for each word; ``''`` where the piece has no further word."""
    later = [F.slice("words", k, F.size("words")) for k in (2, 3)]
    return (words.select("lang", F.inline(F.arrays_zip("words", *later)).alias(*WORDS))
            .select("lang", "w1", *[F.coalesce(w, F.lit("")).alias(w) for w in WORDS[1:]]))


def _counted(found: DataFrame, least: int) -> DataFrame:
    """Occurrences of each phrase that occurs ``least`` times, and of all words of a language (no words)."""
    longest = found.groupBy("lang", *WORDS).agg(F.count(F.lit(1)).alias("n"))
    # A rarer window is no phrase of its own, but counts for its shorter prefixes.
    longest = longest.withColumn("w3", F.when(F.col("n") >= least, F.col("w3")).otherwise(""))
    # Prefixes that end in padding repeat the shorter prefix before it.
    sums = (found.sparkSession.sql("""select lang, w1, w2, w3, sum(n) as n, grouping_id() as level
                                      from {longest} group by lang, rollup (w1, w2, w3)""", longest=longest)
            .where(F.coalesce("w3", F.lit("-")) != "").where(F.coalesce("w2", F.lit("-")) != ""))
    return sums.where("level = 7 or level < 7 and n >= " + str(int(least))).drop("level")


def phrase_counts(docs: DataFrame, least: int = 10, passes: int = 4) -> DataFrame:
    """``(lang, w1, w2, w3, n)`` of every phrase of up to three words that occurs at least ``least`` times.

    Shorter phrases have NULL for the words they lack. A row without words has the number of all words in
    ``lang``; there may be one for each pass.
    """
    spark = docs.sparkSession
    folder, split = new_folder(spark, "phrase-counts"), new_folder(spark, "words")
    split_words(docs).write.parquet(split)
    found = windows(spark.read.parquet(split))
    with shuffles_removed(spark):
        for k in range(passes):
            share = found.where(F.pmod(F.hash("w1"), F.lit(passes)) == k)
            _counted(share, least).write.parquet(f"{folder}/pass={k}")
    return spark.read.parquet(folder).drop("pass")


def _named(counts: DataFrame, words: list[str], total: str) -> DataFrame:
    """Counts of the phrases of ``len(words)`` words, under other names."""
    size = len(words)
    rows = counts.where(F.col(WORDS[size - 1]).isNotNull())
    if size < len(WORDS):
        rows = rows.where(F.col(WORDS[size]).isNull())
    return rows.select("lang", *[F.col(old).alias(new) for old, new in zip(WORDS, words)], F.col("n").alias(total))


def _cut(k: int, left: str, right: str) -> Column:
    """The cut after ``k`` words with its score, in decimals since the products pass 64 bits."""
    score = F.expr(f"(cast(a as decimal(15,0)) * cast(a as decimal(15,0)) * cast(1000000 as decimal(7,0)))"
                   f" div (cast({left} as decimal(15,0)) * cast({right} as decimal(15,0)))")
    return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))


def collocations(docs: DataFrame, least: int = 10, share: int = 50, top: int = 2000, passes: int = 4) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, by how firmly their words belong together.

    ``docs`` has ``text`` and ``lang`` (NULL: ``und``); other columns don't matter. Returns ``lang, rank, phrase, a,
    l, r, n, score``. A phrase occurs ``a`` times, at least ``least``. Of its cuts into two parts, which occur ``l``
    and ``r`` times, the one with the lowest ``score = floor(1000000 a a / (l r))`` counts. A pair is left out if some
    phrase of three words around it occurs in ``share`` percent of its places. ``n`` counts all words of the language.

    Repeated texts count each time. NULL and empty texts have no words, so a table without others gives no rows.
    Equal scores rank by ``a``, then by the phrase's bytes. Counts are exact up to 10^15.
    """
    counts = phrase_counts(docs, least, passes)
    totals = counts.where(F.col("w1").isNull()).groupBy("lang").agg(F.sum("n").alias("n"))
    triples = _named(counts, ["w1", "w2", "w3"], "a")
    around = (triples.select("lang", F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("p"), "a")
              .groupBy("lang", "p.w1", "p.w2").agg(F.max("a").alias("longer")))
    pairs = (_named(counts, ["w1", "w2"], "a").join(around, ["lang", "w1", "w2"], "left")
             .where(F.coalesce("longer", F.lit(0)) * 100 < F.col("a") * share))
    # The parts of a phrase occur at least as often as the phrase, so all of them are among the counts.
    first, last = _named(counts, ["w1"], "first"), _named(counts, ["w2"], "last")
    pairs = (pairs.join(first, ["lang", "w1"]).join(last, ["lang", "w2"])
             .select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", _cut(1, "first", "last").alias("cut")))
    triples = (triples.join(first, ["lang", "w1"]).join(_named(counts, ["w3"], "last"), ["lang", "w3"])
               .join(_named(counts, ["w1", "w2"], "head"), ["lang", "w1", "w2"])
               .join(_named(counts, ["w2", "w3"], "tail"), ["lang", "w2", "w3"])
               .select("lang", F.concat_ws(" ", *WORDS).alias("phrase"), "a",
                       F.least(_cut(1, "first", "tail"), _cut(2, "head", "last")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = pairs.unionByName(triples).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
