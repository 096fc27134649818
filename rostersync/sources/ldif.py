"""Reading and writing LDIF files.

Files are read record by record, so Spark can split them anywhere and order doesn't matter. They are written from
sorted rows, one line or record each, so that no entry has to fit into one row on the way out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostersync.functions import ldif

HEADER = "version: 1\n\n"


def _write(rows: DataFrame, folder: str) -> None:
    """Write column ``text`` of sorted rows, one file for each partition, each with the format's version in front."""
    in_file = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    (rows.select(F.when(in_file == 0, F.concat(F.lit(HEADER), F.col("text"))).otherwise(F.col("text")).alias("value"))
     .write.option("maxRecordsPerFile", 0).text(folder))


def write_entries(dir_entries: DataFrame, folder: str) -> None:
    """Write the entries of a long-form directory as content records.

    There is one record per ``dn`` as spelled, its values ordered by attribute, position and value. Rows without a
    DN are left out, exact repeats written once. A record goes to one file, whose lines are sorted there, not gathered.
    """
    # Sorted, exact repeats stand side by side, so nothing but the sort has to hold a task's rows.
    record = Window.partitionBy("dn").orderBy("attr", "pos", "val")
    value = F.struct("attr", "pos", "val")
    rows = (dir_entries.where(F.col("dn").isNotNull()).select("dn", "attr", "pos", "val").repartition("dn")
            .withColumn("place", F.row_number().over(record)).withColumn("before", F.lag(value).over(record))
            .where((F.col("place") == 1) | ~F.col("before").eqNullSafe(value)))
    head = F.concat(F.lit("\n"), ldif.fold(ldif.line("dn", F.col("dn"))), F.lit("\n"))
    text = ldif.fold(ldif.line(F.col("attr"), F.col("val")))
    _write(rows.select(F.when(F.col("place") == 1, F.concat(head, text)).otherwise(text).alias("text")), folder)


def write_records(records: DataFrame, order: list[Column], folder: str) -> None:
    """Write column ``record`` in ``order``, through all files by name, an empty line after each."""
    _write(records.orderBy(*order).select(F.concat(ldif.fold_all(F.col("record")), F.lit("\n")).alias("text")), folder)


def read_records(spark: SparkSession, path: str, newline: str = "\n") -> DataFrame:
    """Column ``record``: what stands between empty lines. Give ``newline`` if lines end otherwise, as in ``\\r\\n``."""
    return spark.read.option("lineSep", newline * 2).text(path).select(F.trim(F.col("value"), F.lit("\r\n")).alias("record"))


def load_entries(spark: SparkSession, path: str, newline: str = "\n") -> DataFrame:
    """``(dn, attr, pos, val)`` of every value in a dump of content records.

    ``pos`` is the value's place among its attribute's values in the record, from 0. Comments, version lines and
    records without a DN give no rows; names and values stay as written. A record is one row while it is read and may
    have up to 2 GB.
    """
    lines = read_records(spark, path, newline).select(ldif.content_lines(F.col("record")).alias("lines"))
    at = F.array_position(F.transform("lines", lambda x: x["name"]), "dn").cast("int")
    body = lines.withColumn("at", at).where(F.col("at") > 0).select(
        F.col("lines")[F.col("at") - 1].val.alias("dn"),
        F.transform(F.slice("lines", F.col("at") + 1, F.size("lines")),
                    lambda x, i: F.struct(x["name"].alias("attr"), i.alias("i"), x["val"].alias("val"))).alias("values"))
    ordered = body.select("dn", F.array_sort("values").alias("values")).withColumn("attrs", F.transform("values", lambda v: v["attr"]))
    names = F.array_distinct("attrs")
    first = F.map_from_arrays(names, F.transform(names, lambda a: F.array_position(F.col("attrs"), a)))
    return (ordered.withColumn("first", first).select("dn", "first", F.posexplode("values").alias("at", "v"))
            .select("dn", "v.attr", (F.col("at") + 1 - F.col("first")[F.col("v.attr")]).cast("int").alias("pos"), "v.val"))
