"""Lineage cuts for iterative jobs, written to the shared checkpoint folder.

Each round of an iterative job is written as Parquet under the folder the
cluster names in ``spark.checkpoint.dir`` and read back, which both cuts the
lineage and gives the next round fresh column identities (so a frontier can
be joined with the edges it came from).  The run's own folder is removed
when the job is done; nothing else is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.config import ensure_checkpoint_dir


class Scratch:
    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{ensure_checkpoint_dir(spark).rstrip('/')}/strata-scratch-{uuid.uuid4().hex}"
        self.count = 0

    def cut(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` and return a fresh read of it."""
        self.count += 1
        path = f"{self.root}/{self.count}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if fs.exists(p):
            fs.delete(p, True)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc) -> None:
        self.close()
