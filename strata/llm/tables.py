"""Reading corpus tables and storing intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.storage.scratch import Scratch


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and return a read of it.

    The copy cuts the lineage, survives the loss of executors and gives Spark
    the true size of the table when it chooses a join.  It stays in the
    checkpoint folder, because the returned frame is read later.
    """
    return Scratch(df.sparkSession).cut(df)
