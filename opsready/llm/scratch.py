"""Intermediate tables of one run, in the shared folder that the cluster names.

A written table cuts lineage and outlives lost executors; every executor and the
driver can read it.  Tables that a later step has replaced are dropped at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from opsready.sources.storage import checkpoint_dir


class Scratch:
    """Writes intermediate tables under a folder of its own."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.made = spark, f"{checkpoint_dir(spark).rstrip('/')}/tables-{uuid.uuid4().hex}", 0

    def save(self, df: DataFrame) -> DataFrame:
        """``df`` written and read back."""
        path = self.new_path()
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def new_path(self) -> str:
        self.made += 1
        return f"{self.folder}/{self.made}"

    def drop(self, df: DataFrame) -> None:
        """Delete the files of a table that ``save`` returned and nothing reads any more."""
        files = df.inputFiles()
        if files:
            folder = files[0].rpartition("/")[0]
            if f"/{self.folder.rpartition('/')[2]}/" not in folder:
                raise ValueError("only tables that this run wrote can be dropped")
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
