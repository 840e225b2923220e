"""Dated tables stored as Parquet folders partitioned by one date column.

Layout: ``<table>/<column>=<yyyy-mm-dd>/_v=<version>/part-*.parquet`` plus a
``_table.json`` note holding the table and column comments.  Every write makes a
new version and publishes it last (see ``publications``).  So a stopped write never
counts as a partition, a result that is already open stays readable while its
partition is written again, and reruns of a date are idempotent.  A partition can
also consist of several versions, when rows were added to it.

``remove_replaced`` takes the versions that readers no longer see off the disk.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from strata.storage import files, publications

NOTE = "_table.json"
VERSION = "_v"

_made_here: set[str] = set()  # folders of versions that this process wrote


def _value(value) -> str:
    return value.isoformat() if isinstance(value, (dt.date, dt.datetime)) else str(value)


def publish(spark: SparkSession, table: str, values: Iterable, version: str, add: bool = False) -> None:
    """Make ``version`` the one that readers of the partitions ``values`` see; '' hides them.

    With ``add`` they see it besides what the partitions hold already.
    """
    publications.publish(spark, table, [_value(v) for v in values], f"+{version}" if add else version)


def _current(spark: SparkSession, table: str) -> dict[str, tuple[str, ...]]:
    """The versions that readers see of each partition."""
    return {value: p.versions for value, p in publications.load(spark, table).items() if p.versions}


def versions(spark: SparkSession, table: str) -> dict[str, list[str]]:
    """For each partition the versions that it consists of now."""
    return {value: list(names) for value, names in _current(spark, table).items()}


def stamp(spark: SparkSession, table: str) -> str:
    """A value that changes when readers see other rows of the table."""
    return hashlib.sha256(repr(sorted(_current(spark, table).items())).encode("utf-8")).hexdigest()


def with_comments(df: DataFrame, comments: dict[str, str]) -> DataFrame:
    """Attach column comments as field metadata (kept in the Parquet footer)."""
    cols = []
    for name in df.columns:
        if name in comments:
            cols.append(F.col(name).alias(name, metadata={"comment": comments[name]}))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def write_partition(
    df: DataFrame,
    table: str,
    column: str,
    value,
    *,
    sort_by: tuple[str, ...] = (),
    comment: str | None = None,
    column_comments: dict[str, str] | None = None,
    add: bool = False,
) -> str:
    """Replace partition ``column = value`` of ``table`` by ``df``, or add ``df`` to it.

    ``df`` may carry ``column``; it is dropped (the folder name holds it).
    With ``sort_by`` the rows are range-partitioned on those columns and sorted
    within files, so a hot tenant is split over several files while files
    stay ordered for data skipping.
    """
    spark = df.sparkSession
    body = df.drop(column) if column in df.columns else df
    if column_comments:
        body = with_comments(body, column_comments)
    if sort_by:
        body = body.repartitionByRange(*[F.col(c) for c in sort_by]).sortWithinPartitions(*sort_by)
    version = uuid.uuid4().hex
    path = f"{table.rstrip('/')}/{column}={_value(value)}/{VERSION}={version}"
    body.write.parquet(path)
    _made_here.add(path)
    if comment is not None or column_comments:
        note = files.read_json(spark, f"{table}/{NOTE}") or {}
        if comment is not None:
            note["comment"] = comment
        if column_comments:
            merged = dict(note.get("columns", {}))
            merged.update(column_comments)
            note["columns"] = merged
        files.write_json(spark, f"{table}/{NOTE}", note)
    publish(spark, table, [value], version, add)
    return path


def write_partitions(df: DataFrame, table: str, column: str, values: Iterable) -> None:
    """Replace the partitions ``values`` by the rows of ``df`` in one write; a value without rows gets an empty partition."""
    spark, version, values = df.sparkSession, uuid.uuid4().hex, list(values)
    df.withColumn(VERSION, F.lit(version)).write.mode("append").partitionBy(column, VERSION).parquet(table)
    for value in values:
        folder = f"{table.rstrip('/')}/{column}={_value(value)}"
        if f"{VERSION}={version}" not in files.list_dirs(spark, folder):
            df.where(F.lit(False)).drop(column).write.parquet(f"{folder}/{VERSION}={version}")
        _made_here.add(f"{folder}/{VERSION}={version}")
    publish(spark, table, values, version)


def table_note(spark: SparkSession, table: str) -> dict:
    return files.read_json(spark, f"{table}/{NOTE}") or {}


def add_to_note(spark: SparkSession, table: str, **facts) -> None:
    """Keep facts about the table beside its comments."""
    files.write_json(spark, f"{table}/{NOTE}", table_note(spark, table) | facts)


def note_inputs(spark: SparkSession, table: str, values: Iterable, inputs: dict, **more) -> None:
    """Remember what the current versions of the partitions ``values`` were built from, and ``more`` about them."""
    current = _current(spark, table)
    for value in map(_value, values):
        files.write_json(spark, f"{table}/_built/{value}.json", {"version": list(current[value]), "inputs": inputs} | more)


def built_from(spark: SparkSession, table: str, value) -> dict:
    """What was noted about the current version of a partition; empty if nothing was."""
    versions = _current(spark, table).get(_value(value))
    built = files.read_json(spark, f"{table}/_built/{_value(value)}.json") if versions else None
    return built if built and built["version"] == list(versions) else {}


def outdated(spark: SparkSession, table: str, values: Iterable, inputs: dict) -> list:
    """Those of the partitions ``values`` that are missing or were not built from exactly these inputs."""
    return [value for value in values if built_from(spark, table, value).get("inputs") != inputs]


def partitions(spark: SparkSession, table: str, column: str) -> list[str]:
    """The dates that are completely written and not expired."""
    return sorted(_current(spark, table))


def read_table(spark: SparkSession, table: str, schema: StructType, column: str, values: Iterable | None = None) -> DataFrame:
    """Read a dated table, or its partitions ``values``, with an explicit schema.

    Columns missing from older partitions read as NULL.  A table or partition
    that does not exist yet reads as empty.
    """
    body = [f for f in schema.fields if f.name != column]
    part = next((f for f in schema.fields if f.name == column), StructField(column, dt_type()))
    order = [f.name for f in schema.fields]
    current = _current(spark, table)
    wanted = sorted(current) if values is None else [v for v in map(_value, values) if v in current]
    read_schema = StructType(body + [part])
    if not wanted:
        return spark.createDataFrame([], read_schema).select(*order)
    paths = [f"{table.rstrip('/')}/{column}={v}/{VERSION}={version}" for v in wanted for version in current[v]]
    return spark.read.schema(read_schema).option("basePath", table).parquet(*paths).select(*order)


def read_partition(spark: SparkSession, table: str, schema: StructType, column: str, value) -> DataFrame:
    return read_table(spark, table, schema, column, [value])


def dt_type():
    from pyspark.sql.types import DateType

    return DateType()


def expire(spark: SparkSession, table: str, column: str, as_of, days: int) -> list[str]:
    """Drop partitions whose date plus ``days`` is on or before ``as_of``.

    Returns the dropped dates.  Partitions after ``as_of`` are never touched,
    and expiring twice equals expiring once.  Readers no longer see a dropped
    partition, while results opened before stay readable.
    """
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    late = lambda value: dt.date.fromisoformat(value) + dt.timedelta(days=days) <= as_of
    dropped = [value for value in partitions(spark, table, column) if late(value)]
    publish(spark, table, dropped, "")
    return dropped


class Replaced(NamedTuple):
    """Versions of one partition that readers no longer see."""

    value: str
    removed: int
    left: list[str]  # folders that an earlier run wrote, for the storage's own clean-up


def remove_replaced(spark: SparkSession, table: str, column: str, grace: dt.timedelta = dt.timedelta(days=1)) -> list[Replaced]:
    """Remove versions that a later write or retention replaced at least ``grace`` ago.

    Results that were opened before stay readable for that time.  Only folders that
    this process wrote are removed; those of earlier runs are returned by name.  A
    version that is still being written, or was never published, is not touched.
    """
    table, found = table.rstrip("/"), []
    latest = time.time() * 1000 - grace.total_seconds() * 1000
    for value, partition in sorted(publications.load(spark, table).items()):
        if partition.changed > latest:
            continue
        folder = f"{table}/{column}={value}"
        seen = {f"{VERSION}={v}" for v in partition.versions}
        # a write that is not published yet is younger than the partition's last publication
        old = [n for n, at in files.list_dirs(spark, folder).items() if n not in seen and at <= partition.changed]
        own = [n for n in old if f"{folder}/{n}" in _made_here]
        for name in own:
            files.remove_folder(spark, f"{folder}/{name}")
            _made_here.discard(f"{folder}/{name}")
        if old:
            found.append(Replaced(value, len(own), [f"{folder}/{n}" for n in old if n not in own]))
    return found
