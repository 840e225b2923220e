"""Idempotent micro-batch sinks.

``foreachBatch`` delivers a batch at least once (a restart replays the last
unfinished batch), so every sink here is written to give the same table
however often a batch is applied:

* ``append_new``: keyed append; rows whose key is already stored are
  dropped by an anti-join against the stored table (read only for the
  partitions the batch touches), so a replay appends nothing.
* ``upsert_latest``: keyed upsert; the affected partitions are rebuilt
  from stored rows plus the batch, keeping the latest version per key.
* ``publish_batch``: publishes the batch as the partition of its batch id,
  which replaces any earlier attempt; open results stay readable.

The state of a stream lives in these tables, not in executor memory, so it
grows with storage rather than with the cluster's RAM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata.operators.latest import latest_per_key
from strata.storage import files, tables

BATCH = "batch"


def stream_of(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder of Parquet files, or one file."""
    if path.endswith(".parquet"):
        folder, name = path.rsplit("/", 1)
        path = f"{folder}/{{{name}}}"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that ``append_new`` stored so far."""
    return spark.read.schema(schema).parquet(path) if files.list_dirs(spark, path) else spark.createDataFrame([], schema)


def _values(df: DataFrame, col: str) -> list:
    """Distinct partition values of a micro-batch (dates: bounded by the batch's span)."""
    return [r[0] for r in df.select(col).distinct().collect()]


def append_new(batch: DataFrame, path: str, keys: Sequence[str], part: str) -> list:
    """Append rows whose key is not stored yet; returns the partitions the batch touched."""
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(list(keys))
    touched = _values(fresh, part)
    if not touched:
        return []
    stored = appended(spark, path, fresh.schema).where(F.col(part).isin(touched))
    new = fresh.join(stored.select(*keys, part), [*keys, part], "left_anti")
    cols = [c for c in fresh.columns if c != part] + [part]
    new.select(*cols).write.mode("append").partitionBy(part).parquet(path)
    return touched


def upsert_latest(batch: DataFrame, path: str, keys: Sequence[str], order: Sequence[str], part: str) -> None:
    """Publish new versions of the partitions the batch touches, with the latest row per key."""
    spark = batch.sparkSession
    touched = _values(batch, part)
    if not touched:
        return
    stored = tables.read_table(spark, path, batch.schema, part, touched)
    merged = latest_per_key(stored.unionByName(batch), list(keys), list(order))
    tables.write_partitions(merged, path, part, touched)


def publish_batch(df: DataFrame, path: str, batch_id: int) -> None:
    tables.write_partition(df, path, BATCH, batch_id)


def published_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all batches that ``publish_batch`` stored."""
    return tables.read_table(spark, path, StructType([*schema.fields, StructField(BATCH, LongType())]), BATCH).drop(BATCH)
