"""Credentials in texts, with a random forest that removes false alarms.

Any long run of letters, digits and ``+ / _ -`` is a candidate, and so is any value assigned to a
credential's name, however short and with its punctuation. A forest judges it by its
length, how often the kind of character changes, how much of it dictionary words cover, the
path of its document and the words beside it. The forest learns from labelled findings.
:func:`plain_cases` labels those that need no judgement, as a start where nobody has labelled
any. Everything is made of built-in functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.session import cut_lineage

CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}={0,2}"
# Names that credentials are commonly assigned to.
NAME = "(?i:token|secret|passw(?:or)?d|pwd|api_?key|access_?key|auth|credential|private_?key)"
NAMES = NAME + r"[\w\-]*$"
# What assigns a value to such a name, and the value: up to the closing quote, or else to white space.
# Possessive parts read a run of such characters once, however often it contains a name.
ASSIGNS = rf"""(?<![A-Za-z0-9+/_\-])(?:[A-Za-z0-9+/_\-]*[+/])?+(?=[\w\-]*?{NAME})[\w\-]++["']?[ \t]*+[=:][ \t]*+["']?"""
VALUE = r"""(?<=")[^"\r\n]+(?=")|(?<=')[^'\r\n]+(?=')|[^\s"']+(?<![,;.)\]}])"""
FOUND = f"({ASSIGNS})({VALUE})|({CANDIDATE})"
# Shorter credentials are masked only where they are assigned, for other words may contain them.
SHORT = 8
# A dictionary word stands in at least so many different texts.
WORD_COUNT = 5
# Labelled findings of each class that the forest is fitted on, chosen by a hash.
SAMPLE = 5_000
FEATURES = ["size", "changes", "digits", "variety", "covered", "slashes", "path_kind", "named", "assigned", "quoted", "word_kind"]


def candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, text_key, path, value, before, after): each distinct text's candidates and what stands beside them.

    Texts are read once from left to right, however many candidates they hold. ``path`` names
    the column with the document's path, if there is one.
    """
    place = F.col(path).cast("string") if path else F.lit(None).cast("string")
    # Two control characters mark where a candidate begins and ends.
    marked = F.regexp_replace(F.translate(F.coalesce("text", F.lit("")), "\x01\x02", "  "), FOUND, "$1\x01$2$3\x02")
    parts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce(place, F.lit("")).alias("path"),
                        F.split(marked, "\x01").alias("parts")).where(F.size("parts") > 1)
    each = F.transform(F.sequence(F.lit(1), F.size("parts") - 1), lambda i: F.struct(
        F.substring_index(F.get("parts", i), "\x02", 1).alias("value"),
        F.right(F.translate(F.get("parts", i - 1), "\x02", ""), F.lit(48)).alias("before"),
        F.left(F.substring_index(F.get("parts", i), "\x02", -1), F.lit(16)).alias("after")))
    return parts.select("doc_id", "text_key", "path", F.inline(each))


def dictionary(docs: DataFrame) -> DataFrame:
    """(word): lower-case runs of letters outside candidates that at least ``WORD_COUNT`` different texts have."""
    rest = F.regexp_replace("text", FOUND, "$1 ")
    words = docs.select("text").distinct().select(
        F.explode(F.array_distinct(F.split(F.lower(rest), r"[^\p{L}]+"))).alias("word"))
    return words.groupBy("word").count().where((F.col("count") >= WORD_COUNT) & (F.length("word") > 2)).select("word")


def described(found: DataFrame, words: DataFrame) -> DataFrame:
    """``found`` (distinct rows of :func:`candidates`) with the columns in ``FEATURES``, all of them numbers."""
    runs = found.select("value").distinct().select("value", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0)))).alias("word"))
    covered = runs.join(words, "word").groupBy("value").agg(F.sum(F.length("word")).alias("letters"))
    value, before = F.col("value"), F.regexp_replace("before", r"""[\s"'=:]+$""", "")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]", "a"), "[A-Z]", "B"), "[0-9]", "0")
    size, word = F.length(value), F.regexp_extract(before, r"(\S*)$", 1)

    def yes(test: Column) -> Column:
        return F.coalesce(test.cast("double"), F.lit(0.0))

    return found.join(covered, "value", "left").withColumns({
        "size": size.cast("double"),
        "changes": (F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1) / size,
        "digits": F.length(F.regexp_replace(value, "[^0-9]", "")) / size,
        "variety": F.size(F.array_distinct(F.split(value, ""))).cast("double"),
        "covered": F.coalesce(F.col("letters") / size, F.lit(0.0)),
        "slashes": F.length(F.regexp_replace(value, "[^/]", "")).cast("double"),
        "path_kind": F.pmod(F.xxhash64("path"), F.lit(32)).cast("double"),
        "named": yes(F.regexp_like(word, F.lit(NAMES))),
        "assigned": yes(F.regexp_like("before", F.lit(r"""[=:]\s*["']?$"""))),
        "quoted": yes(F.regexp_like("before", F.lit("[\"']$")) & F.regexp_like("after", F.lit("^[\"']"))),
        "word_kind": F.pmod(F.xxhash64(F.lower(word)), F.lit(32)).cast("double"),
    }).drop("letters")


def plain_cases(found: DataFrame) -> DataFrame:
    """``found`` with ``label``: 1 for random values assigned to a credential's name, 0 for words, and for numbers and letters elsewhere.

    All others are left out.
    """
    return found.withColumn("label", plain_label()).where("label is not null")


def plain_label() -> Column:
    """The label of :func:`plain_cases`, NULL for findings that need judgement."""
    random = (F.col("covered") < 0.3) & (F.col("digits") > 0) & (F.col("digits") < 1) & (F.col("variety") >= 8)
    given = (F.col("named") > 0) & (F.col("assigned") > 0)
    return (F.when(random & given, 1.0)
            .when((F.col("covered") >= 0.6) | ~given & F.col("digits").isin(0.0, 1.0), 0.0))


def judged(found: DataFrame, labelled: DataFrame) -> DataFrame:
    """``found`` with ``chance``, the forest's probability that a finding is a credential.

    ``labelled`` has ``label`` (0 or 1) beside the features. With labels of one class only there is
    nothing to learn: then only findings that :func:`plain_cases` labels 1 get 1, and all others 0.
    """
    parts = [labelled.where(F.col("label") == k).orderBy(F.xxhash64("value", "before")).limit(SAMPLE) for k in (0.0, 1.0)]
    sample = cut_lineage(parts[0].unionAll(parts[1]).select(*FEATURES, "label"))
    classes = sorted(r[0] for r in sample.select("label").distinct().collect())
    if len(classes) < 2:
        return found.withColumn("chance", F.coalesce(plain_label(), F.lit(0.0)))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=7, featureSubsetStrategy="sqrt").fit(assemble.transform(sample))
    return forest.transform(assemble.transform(found)).select(
        *found.columns, vector_to_array("probability")[1].alias("chance"))


def scan_secrets(docs: DataFrame, path: str | None = None, labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate of every row, with its features, ``chance`` and ``is_secret``.

    ``docs`` has doc_id and text, and ``path`` names the column of the document's path. ``labelled``
    are findings with ``label``; without it, :func:`plain_cases` are used. Texts that are null or
    have no candidate give no rows. A value found twice with the same words beside it gives one row for
    each document row; other columns are ignored.
    """
    found = cut_lineage(candidates(docs, path))
    # Copies of a finding are judged once.
    cases = cut_lineage(described(found.select("path", "value", "before", "after").distinct(), dictionary(docs)))
    chances = judged(cases, plain_cases(cases) if labelled is None else labelled)
    keys = ["path", "value", "before", "after"]
    return found.join(chances, keys).select(
        "doc_id", "text_key", "path", "value", "before", "after", *FEATURES, "chance", (F.col("chance") >= 0.5).alias("is_secret"))


def redact_secrets(docs: DataFrame, path: str | None = None, mark: str = "[secret]") -> DataFrame:
    """All rows of ``docs`` with credentials in ``text`` replaced by ``mark``; ``n_chars``, if there, follows the text.

    NULL and empty texts stay as they are. Repeated rows stay and are masked alike.
    """
    sign = F.when(F.length("value") < SHORT, F.regexp_extract("before", r"""([\w\-]*["']?[ \t]*[=:][ \t]*["']?)$""", 1)).otherwise("")
    secrets = scan_secrets(docs, path).where("is_secret").select("text_key", "value", sign.alias("sign")).distinct()
    # Longer values first, for one may contain another.
    by_text = secrets.groupBy(F.col("text_key").alias("__key")).agg(
        F.array_sort(F.collect_list(F.struct("sign", "value")), lambda a, b: F.length(b["value"]) - F.length(a["value"])).alias("__values"))
    joined = docs.withColumn("__key", F.xxhash64("text")).join(by_text, "__key", "left")
    clean = F.when(F.col("__values").isNull(), F.col("text")).otherwise(
        F.aggregate("__values", F.col("text"), lambda text, v: F.replace(
            text, F.concat(v["sign"], v["value"]), F.concat(v["sign"], F.lit(mark)))))
    out = joined.withColumn("text", clean)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("__values").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(kind))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns])
