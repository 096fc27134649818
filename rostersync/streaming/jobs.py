"""Structured Streaming forms of eligibility and the user snapshot.

Both read an input table as a file stream (a folder of Parquet files, or one
file), so rows may arrive in any order and batching, and both end in the same
result as their batch counterpart over the whole table.

* Eligibility is monotone: a person becomes eligible with any qualifying
  employment and never stops, so a stream-static join against the fixed tables
  followed by de-duplication on ``id`` appends each person once.
* The user snapshot needs every value of an entry, which may be split across
  batches, and the OUs that decide who is in the snapshot may arrive after the
  users. The stream therefore maintains the per-entry table (classes and first
  values) with a stateful aggregation in update mode and appends each batch's
  updated entries; the batch operator reads the snapshot from the latest row
  of each entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostersync import schemas
from rostersync.config import SyncConfig
from rostersync.operators import directory, hr

SNAPSHOT_ATTRS = ("name", "samaccountname", "mail", "cn", "displayname", "givenname", "sn",
                  "userprincipalname")


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path``, a folder of Parquet files or a single file.

    A single file is given to the source as a glob that matches only itself,
    because the file source lists folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    glob = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(glob)


def eligible_stream(employees: DataFrame, persons: DataFrame, allowed_posts: DataFrame,
                    person_san: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Streaming ids of eligible persons, each emitted once."""
    entitled = hr.entitled_employments(employees, allowed_posts, cfg.as_of)
    ids = entitled.select(F.col("person_id").alias("id"))
    ids = hr.unlinked(ids, "id", person_san, "person_id")
    known = persons.select("id").where(F.col("id").isNotNull()).distinct()
    return ids.join(known, "id", "left_semi").dropDuplicates(["id"])


def run_eligible_stream(spark: SparkSession, employees_path: str, persons: DataFrame,
                        allowed_posts: DataFrame, person_san: DataFrame, cfg: SyncConfig,
                        folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every employment file available now; return the eligible ids written so far.

    ``folder`` holds the stream's checkpoint and its Parquet output, so a rerun
    continues where the last one stopped.
    """
    stream = file_stream(spark, employees_path, schemas.EMPLOYEES, max_files_per_trigger)
    query = (eligible_stream(stream, persons, allowed_posts, person_san, cfg)
             .writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True)
             .start(f"{folder}/eligible"))
    query.awaitTermination()
    return spark.read.schema("id string").parquet(f"{folder}/eligible")


def entry_updates(dir_entries: DataFrame) -> DataFrame:
    """Streaming per-entry aggregate of the attributes the user snapshot reads."""
    return directory.entry_table(dir_entries, SNAPSHOT_ATTRS)


def append_updates(folder: str):
    """Writer of a micro-batch: appends its updated entries, with the batch's id, to ``folder``.

    A replayed batch appends the same rows under the same id again, which changes no latest row.
    """
    def write(updates: DataFrame, batch_id: int) -> None:
        updates.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(folder)
    return write


def latest_entries(updates: DataFrame) -> DataFrame:
    """Each entry as its last batch left it."""
    columns = [c for c in updates.columns if c not in ("dn", "batch_id")]
    return (updates.groupBy("dn").agg(F.max_by(F.struct(*columns), "batch_id").alias("last"))
            .select("dn", "last.*"))


def run_snapshot_stream(spark: SparkSession, dir_entries_path: str, cfg: SyncConfig, folder: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every directory export file available now; return the user snapshot."""
    stream = file_stream(spark, dir_entries_path, schemas.DIR_ENTRIES, max_files_per_trigger)
    updates = entry_updates(stream)
    query = (updates.writeStream.outputMode("update")
             .option("checkpointLocation", f"{folder}/checkpoint")
             .foreachBatch(append_updates(f"{folder}/entries"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    # An empty first part, so that a stream without any file has a result too.
    none = spark.createDataFrame([], T.StructType([*updates.schema.fields, T.StructField("batch_id", T.LongType())]))
    none.write.mode("append").parquet(f"{folder}/entries")
    entries = latest_entries(spark.read.schema(none.schema).parquet(f"{folder}/entries"))
    return directory.snapshot_users(entries, cfg)
