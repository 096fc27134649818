"""Keeping the disk that a job's own tables take within bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostersync.session import new_folder


class Scratch:
    """Tables that a job writes for itself in the shared folder and removes as soon as it is done with them."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = new_folder(spark, label)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` under a new name and read it back."""
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def remove(self, *names: str) -> None:
        """Remove tables that :meth:`keep` wrote; nothing may read them any more."""
        context = self.spark.sparkContext
        for name in names:
            path = context._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
