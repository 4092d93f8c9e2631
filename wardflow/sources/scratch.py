"""Intermediate tables of one job, written to the shared checkpoint folder.

A loop that joins its own earlier result needs its lineage cut, and a job
that reads an expensive intermediate result twice needs it stored where
every executor can reach it. Both write Parquet into a folder of their own
under the session's checkpoint folder, so the result survives lost
executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..config import checkpoint_root


class Scratch:
    """A fresh folder for the intermediate tables of one run of a job.

    Tables that a returned, still unread result depends on stay in the folder;
    a job drops those it has finished with.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write the rows and return the written table.

        Zstandard works without the buffers outside the heap that the default
        codec keeps for every file until the next garbage collection.
        """
        df.write.option("compression", "zstd").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, name: str) -> None:
        """Delete one table written by this object."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
