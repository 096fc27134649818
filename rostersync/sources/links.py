"""The links between logins and HR codes, kept as a table that only grows, whole versions at a time.

A version takes effect when its entry in the log is written, which is one small file. What an append wrote before
that stays unread, so a stopped append leaves the links as they were and can be done again. One run appends at a time.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.config import CONF_LINKS
from rostersync.session import cut_lineage, work_root

LINK = ("kind", "san", "source_id")
# Link table and its code column, by kind of link.
TABLES = {"person": ("person_san", "person_id"), "dept": ("department_san", "department_id"), "post": ("post_san", "post_id")}


def as_links(df: DataFrame, kind: str) -> DataFrame:
    """Rows of a link table as ``(kind, san, source_id)``."""
    return df.select(F.lit(kind).alias("kind"), "san", F.col(TABLES[kind][1]).alias("source_id"))


def all_links(inputs) -> DataFrame:
    """The distinct links of all three link tables."""
    person, dept, post = (as_links(getattr(inputs, table), kind) for kind, (table, _) in TABLES.items())
    return person.unionByName(dept).unionByName(post).distinct()


class LinkStore:
    """The links under ``folder``, which must be reachable by every executor."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def parts(self) -> dict[int, str]:
        """The folder that each version added, by number."""
        try:
            log = self.spark.read.parquet(f"{self.folder}/log/*").collect()  # one row for each version
        except AnalysisException:
            return {}
        return {r.version: r.part for r in log}

    def read(self, version: int | None = None) -> DataFrame:
        """``(kind, san, source_id, version)`` of all links up to ``version``, by default the last."""
        paths = [f"{self.folder}/{part}" for n, part in self.parts().items() if version is None or n <= version]
        return self.spark.read.schema("kind string, san string, source_id string, version int").parquet(*paths)

    def table(self, kind: str) -> DataFrame:
        """The links of one kind with the columns of their link table."""
        return self.read().where(F.col("kind") == kind).select("san", F.col("source_id").alias(TABLES[kind][1]))

    def stage(self, links: DataFrame) -> tuple[int, str] | None:
        """Write the links not stored yet, for :meth:`publish`; None if there are none. Readers don't see them."""
        parts = self.parts()
        fresh = links.select(*LINK).distinct()
        if parts:
            fresh = cut_lineage(fresh.join(self.read(), list(LINK), "left_anti"))
            if fresh.isEmpty():
                return None
        version, part = max(parts, default=-1) + 1, f"links-{uuid.uuid4().hex}"
        fresh.withColumn("version", F.lit(version)).write.parquet(f"{self.folder}/{part}")
        return version, part

    def publish(self, version: int, part: str) -> None:
        """Let a staged version take effect; fails if another append took its number."""
        row = self.spark.createDataFrame([(version, part)], "version int, part string")
        row.coalesce(1).write.mode("errorifexists").parquet(f"{self.folder}/log/{version:010d}")

    def append(self, links: DataFrame) -> None:
        """Add the links not stored yet as one version; without such links, nothing changes."""
        staged = self.stage(links)
        if staged:
            self.publish(*staged)


def open_store(spark: SparkSession, source: str) -> LinkStore:
    """Where jobs append links: the folder that ``spark.rostersync.links`` names, else one for each export folder."""
    folder = spark.conf.get(CONF_LINKS, None)
    return LinkStore(spark, folder or f"{work_root(spark)}/links-{zlib.crc32(source.rstrip('/').encode()):08x}")
