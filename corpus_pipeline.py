"""Documents to training sequences: toxic ones out, one of each near-duplicate group, credentials masked, packed.

Each stage takes ``(spark, docs, folder)`` and gets all that the one before it kept. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostersync.llm import jobs
from rostersync.llm.packing import pack_documents
from rostersync.llm.secret_scan import redact_secrets
from rostersync.llm.simhash_groups import one_per_group
from rostersync.llm.toxic_spans import drop_toxic
from rostersync.session import new_folder
from rostersync.sources.tables import table_path


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return drop_toxic(docs, jobs.toxicity_model(spark, folder))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose shingle fingerprints are at most 3 bits apart."""
    return one_per_group(docs)


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, credentials masked."""
    return redact_secrets(docs, path="source")


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and their places in sequences of 2048."""
    return pack_documents(docs, jobs.vocabulary_file())


STAGES = [("toxicity", toxicity), ("near_duplicates", near_duplicates), ("secrets", secrets), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = new_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
