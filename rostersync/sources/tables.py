"""Readers of the HR export and the directory export.

Every table is read with its fixed schema. The file's own schema is checked
first, from the Parquet footer only, so a renamed column or a changed type fails
the job instead of silently turning into NULLs or a coerced value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostersync import schemas
from rostersync.operators.directory import dealt, entry_values


class SchemaMismatch(ValueError):
    """A source file does not carry the columns and types the job expects."""


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, expected: T.StructType, name: str) -> None:
    got = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in expected.fields:
        if f.name not in got:
            problems.append(f"missing column {f.name}")
        elif got[f.name] != f.dataType:
            problems.append(f"column {f.name} is {got[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    known = {f.name for f in expected.fields}
    problems += [f"unexpected column {name}" for name in got if name not in known]
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, source: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table with its fixed schema, failing on a mismatch.

    The footer is checked on every open, since a file may have been rewritten.
    """
    expected = schema or schemas.TABLES[name]
    path = table_path(source, name)
    check_schema(spark.read.parquet(path).schema, expected, name)
    return spark.read.schema(expected).parquet(path)


class Inputs:
    """The nine input tables of a run, each read on first use.

    ``source`` is a folder holding one ``<table>.parquet`` per table. Tables can
    also be handed in directly (for a run whose state comes from a previous one).
    """

    def __init__(self, spark: SparkSession, source: str | None = None, **tables: DataFrame):
        self.spark = spark
        self.source = source
        self._tables: dict[str, DataFrame] = dict(tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._tables:
            if self.source is None:
                raise KeyError(f"table {name} was not given and there is no source folder")
            self._tables[name] = read_table(self.spark, self.source, name)
        return self._tables[name]

    def replace(self, **tables: DataFrame) -> "Inputs":
        merged = {name: getattr(self, name) for name in schemas.TABLES
                  if name in self._tables or self.source is not None}
        merged.update(tables)
        return Inputs(self.spark, None, **merged)


def load_hr_export(inputs: Inputs) -> DataFrame:
    """Rows read and distinct rows kept, per HR table (NULLs equal NULLs)."""
    parts = []
    for name in schemas.HR_TABLES:
        df = getattr(inputs, name)
        counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counts.agg(
            F.lit(name).alias("table"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_read"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_directory_export(dir_entries: DataFrame) -> DataFrame:
    """Directory rows with a DN, exact repeats removed, nothing else changed."""
    # Sorted, exact repeats stand side by side, so nothing but the sort has to hold a task's rows.
    same = Window.partitionBy("dn", "part", "attr", "val", "pos").orderBy("pos")
    rows = dealt(entry_values(dir_entries)).withColumn("copy", F.row_number().over(same))
    return rows.where(F.col("copy") == 1).select(*dir_entries.columns)
