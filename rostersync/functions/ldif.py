"""LDIF (RFC 2849), the text format in which directories hand out entries and take in changes, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 76
# A value that may stand as it is: ASCII without NUL, LF and CR, no space, colon or < in front, no space at the end.
SAFE = r"(?s)\A(?:[\x01-\x09\x0B\x0C\x0E-\x1F!-9;=-\x7F](?:[\x01-\x09\x0B\x0C\x0E-\x7F]*[\x01-\x09\x0B\x0C\x0E-\x1F!-\x7F])?)?\z"


def line(name, value: Column) -> Column:
    """``name: value``, or ``name:: `` and base64 for values that can't stand as they are."""
    name = F.lit(name) if isinstance(name, str) else name
    coded = F.replace(F.base64(F.encode(value, "UTF-8")), F.lit("\r\n"), F.lit(""))
    return F.when(value.rlike(SAFE), F.concat(name, F.lit(": "), value)).otherwise(F.concat(name, F.lit(":: "), coded))


def fold(text: Column) -> Column:
    """Lines of at most 76 characters: what is too much goes on after a line break and a space."""
    rest = text.substr(F.lit(WIDTH + 1), F.length(text))
    return F.when(F.length(text) <= WIDTH, text).otherwise(
        F.concat(F.substring(text, 1, WIDTH), F.regexp_replace(rest, f"(?s)(.{{1,{WIDTH - 1}}})", "\n $1")))


def fold_all(record: Column) -> Column:
    """A record of several lines with each of them folded."""
    return F.array_join(F.transform(F.split(record, "\n"), fold), "\n")


def _value(text: Column) -> Column:
    """The value in what follows a name's colon."""
    coded = text.startswith(":")
    inner = F.ltrim(F.when(coded, F.substr(text, F.lit(2))).otherwise(text))
    return F.when(coded, F.decode(F.unbase64(inner), "UTF-8")).otherwise(inner)


def content_lines(record: Column) -> Column:
    """``name`` and ``val`` of a record's lines, unfolded and decoded; no comments."""
    lines = F.split(F.regexp_replace(record, "\r?\n ", ""), "\r?\n")
    kept = F.filter(lines, lambda x: ~x.startswith("#") & x.contains(":"))
    return F.transform(kept, lambda x: F.struct(
        F.substring_index(x, ":", 1).alias("name"), _value(F.substr(x, F.instr(x, ":") + 1)).alias("val")))


def change_records(new_rows: DataFrame, changes: DataFrame) -> DataFrame:
    """One ``record`` for each new entry (``add``) and for each edit (``modify``), with ``dn`` and ``changetype``.

    ``attr``, ``op`` and ``val`` say which edit a record is; they are NULL for new entries. Records are unfolded.
    """
    def record(changetype: str, body: Column) -> Column:
        return F.concat_ws("\n", line("dn", F.col("dn")), F.lit(f"changetype: {changetype}"), body)

    rows = F.array_sort(F.collect_list(F.struct("attr", "pos", line(F.col("attr"), F.col("val")).alias("line"))))
    adds = new_rows.groupBy("dn").agg(rows.alias("rows")).select(
        "dn", *[F.lit(None).cast("string").alias(c) for c in ("attr", "op", "val")], F.lit("add").alias("changetype"),
        record("add", F.array_join(F.transform("rows", lambda r: r.line), "\n")).alias("record"))
    edit = F.concat_ws("\n", F.concat("op", F.lit(": "), "attr"), line(F.col("attr"), F.col("val")), F.lit("-"))
    edits = changes.select("dn", "attr", "op", "val", F.lit("modify").alias("changetype"), record("modify", edit).alias("record"))
    return adds.unionByName(edits)
