"""Raw layer (ODS): dated copies of the extracts and the jobs built on them.

* ``load_extract_days``: copy extract days of the six source tables into
  ``ods_<table>`` partitions ``pt = day``, replacing only those days.
* ``merge_current_state``: upsert extract days into a current-state table
  (latest change per id), one state per merged day.
* ``order_full_snapshot`` / ``order_item_increment``: the ``_df`` and ``_di``
  loads of the detail layer, plus a one-pass backfill and retention.
* ``type_normalize``: cast a raw table to the warehouse's standard types.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from strata.config import as_date
from strata.functions.cleaning import WAREHOUSE_DECIMAL, is_live, next_day_start, norm_code, tenant_text
from strata.operators.latest import latest_per_key, state_at_end_of, states_over
from strata.plans.raw import RawLayer, note_whole_load, ods_path
from strata.sources.schemas import EXTRACT_TABLES, flat_schema, schema_of
from strata.storage import tables

RETENTION_DAYS = 7


# ---- raw-layer loads -------------------------------------------------------

def load_extract_days(raw: RawLayer, warehouse: str, table: str, days: Sequence[dt.date]) -> None:
    """Copy the rows of ``days`` of one extract into its raw-layer table.

    A raw copy: all columns and types as read, repeated rows kept.  Each day
    listed replaces its own partition only, and a day without rows still
    gets an (empty) partition.  Several days go out in one write.
    """
    spark = raw.spark
    path = ods_path(warehouse, table)
    days = sorted({as_date(d) for d in days})
    if not days:
        return
    src = raw.table(table)
    if len(days) == 1:
        tables.write_partition(src.where(F.col("pt") == F.lit(days[0])), path, "pt", days[0])
        return
    rows = src.where(F.col("pt").isin(days))
    # A raw copy moves no data between tasks: each task writes its rows under their own day.
    tables.write_partitions(rows, path, "pt", days)


def ods_load(df: DataFrame, target: str, column_map: dict[str, str], truncate: bool, fmt: str = "parquet") -> None:
    """Copy mapped source columns into a raw-layer table, replacing it (truncate) or appending."""
    mapped = df.select(*[F.col(src).alias(dst) for src, dst in column_map.items()])
    mapped.write.mode("overwrite" if truncate else "append").format(fmt).save(target)


def extract_days(raw: RawLayer, table: str) -> list[dt.date]:
    """Extract dates present in one source table (a small distinct aggregate)."""
    return sorted(r[0] for r in raw.table(table).select("pt").distinct().collect() if r[0] is not None)


def ods_partition_report(spark: SparkSession, warehouse: str, day: dt.date) -> DataFrame:
    """What each raw-layer partition ``pt = day`` holds: rows and distinct ids."""
    parts = []
    for table in EXTRACT_TABLES:
        schema = schema_of(table)
        first = schema.fields[0].name
        df = tables.read_partition(spark, ods_path(warehouse, table), schema, "pt", day)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(first).alias("distinct_ids")).select(
                F.lit(table).alias("table_name"), F.lit(day).alias("pt"), "rows", "distinct_ids"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _each_table(fn) -> list:
    """Run ``fn(table)`` for the six extracts as concurrent Spark jobs; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=len(EXTRACT_TABLES)) as pool:
        return [f.result() for f in [pool.submit(fn, t) for t in EXTRACT_TABLES]]


def ods_daily_load(raw: RawLayer, warehouse: str, day) -> DataFrame:
    """Load extract day ``day`` of all six source tables and report the partitions."""
    day = as_date(day)
    _each_table(lambda table: load_extract_days(raw, warehouse, table, [day]))
    return ods_partition_report(raw.spark, warehouse, day)


def ods_catch_up(raw: RawLayer, warehouse: str, day) -> list[dt.date]:
    """Load ``day`` and every extract day the raw layer does not hold yet."""
    day = as_date(day)

    def catch_up(table):
        source = raw.fingerprints([table])[table]
        stored = RawLayer(raw.spark, raw.source_dir, warehouse)
        have = set(tables.partitions(raw.spark, ods_path(warehouse, table), "pt"))
        same = not have or stored.fingerprints([table])[table] == source
        days = extract_days(raw, table)
        # rows may have come late for days that are loaded already
        wanted = [d for d in days if d.isoformat() not in have] if same else days
        wanted = sorted(set(wanted) | {day})
        load_extract_days(raw, warehouse, table, wanted)
        note_whole_load(raw.spark, warehouse, table, source)
        return wanted

    return sorted({d for days in _each_table(catch_up) for d in days})


# ---- current state -----------------------------------------------------------

def merge_current_state(raw: RawLayer, warehouse: str, table: str, day) -> DataFrame:
    """Upsert every extract day up to ``day`` into the current-state table of ``table``.

    One row per id: its latest change (greatest modify_time); deletions are
    changes and stay with their flag.  The state after each merged day is a
    partition, and a merge continues from the last one before ``day``.  A day
    merged again, or after later ones, may bring new rows, so the later states
    are hidden and built anew when they are asked for.
    """
    spark, day, schema = raw.spark, as_date(day), schema_of(table)
    path = f"{warehouse}/state/{table}_current"
    stored = [dt.date.fromisoformat(d) for d in tables.partitions(spark, path, "as_of")]
    tables.publish(spark, path, [d for d in stored if d > day], "")
    rows = raw.table(table).where(F.col("pt") <= F.lit(day))
    before = max((d for d in stored if d < day), default=None)
    if before is not None:
        state = tables.read_partition(spark, path, schema, "as_of", before)
        rows = state.unionByName(rows.where(F.col("pt") > F.lit(before)))
    tables.write_partition(latest_per_key(rows, ["id"], ["modify_time"]), path, "as_of", day)
    return tables.read_partition(spark, path, schema, "as_of", day)


# ---- detail-layer snapshots ------------------------------------------------------

ORDER_SNAPSHOT = "dwd_po_order_snapshot_df"
ORDER_SNAPSHOT_SCHEMA = flat_schema(
    "_pt DATE, pur_id STRING, order_id BIGINT, code STRING, status STRING, amount DECIMAL(30,10), "
    "currency STRING, create_time TIMESTAMP_NTZ, modify_time TIMESTAMP_NTZ"
)
ORDER_SNAPSHOT_COMMENTS = {
    "_pt": "快照日期 snapshot date",
    "pur_id": "租户 tenant",
    "order_id": "订单ID order id",
    "code": "订单编号 order code",
    "status": "订单状态 status code",
    "amount": "订单金额 amount, 0 when unknown",
    "currency": "币种 currency",
    "create_time": "创建时间 created",
    "modify_time": "修改时间 last change",
}
ITEM_INCREMENT = "dwd_po_order_item_change_di"
ITEM_INCREMENT_SCHEMA = flat_schema(
    "_pt DATE, pur_id STRING, order_item_id BIGINT, order_id BIGINT, status STRING, count DECIMAL(18,4), "
    "tax_included_price DECIMAL(18,4), tax_included_amount DECIMAL(18,4), is_deleted TINYINT, "
    "modify_time TIMESTAMP_NTZ"
)


def _snapshot_columns(state: DataFrame, pt_col) -> DataFrame:
    return state.select(
        pt_col.alias("_pt"),
        tenant_text("purchaser_id").alias("pur_id"),
        F.col("id").alias("order_id"),
        "code",
        norm_code("status").alias("status"),
        F.coalesce(F.col("amount"), F.lit(0)).cast(WAREHOUSE_DECIMAL).alias("amount"),
        norm_code("currency").alias("currency"),
        "create_time",
        "modify_time",
    )


SNAPSHOT_INPUT = ("id", "purchaser_id", "code", "status", "amount", "currency", "create_time", "modify_time", "is_deleted")


def order_full_snapshot(orders: DataFrame, day) -> DataFrame:
    """Live orders as they stood at the end of ``day``."""
    day = as_date(day)
    state = state_at_end_of(orders.select(*SNAPSHOT_INPUT), day).where(is_live())
    return _snapshot_columns(state, F.lit(day))


def order_snapshots_for_range(orders: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Full snapshots of every day in ``[first, last]``, computed in one pass."""
    live = states_over(orders.select(*SNAPSHOT_INPUT), first, last).where(is_live())
    days = live.withColumn("_day", F.explode(F.sequence("from_day", "to_day")))
    return _snapshot_columns(days, F.col("_day"))


def order_item_increment(items: DataFrame, day) -> DataFrame:
    """Order-line changes made on ``day`` (any extract), latest per line."""
    day = as_date(day)
    rows = items.select(
        "id", "order_id", "purchaser_id", "status", "count", "tax_included_price",
        "tax_included_amount", "is_deleted", "modify_time",
    ).where((F.col("modify_time") >= F.lit(day).cast("timestamp_ntz")) & (F.col("modify_time") < next_day_start(day)))
    latest = latest_per_key(rows, ["id"], ["modify_time"])
    return latest.select(
        F.lit(day).alias("_pt"),
        tenant_text("purchaser_id").alias("pur_id"),
        F.col("id").alias("order_item_id"),
        "order_id",
        norm_code("status").alias("status"),
        "count",
        "tax_included_price",
        "tax_included_amount",
        "is_deleted",
        "modify_time",
    )


def snapshot_path(warehouse: str) -> str:
    return f"{warehouse}/dwd/{ORDER_SNAPSHOT}"


def write_order_snapshot(raw: RawLayer, warehouse: str, day) -> DataFrame:
    day = as_date(day)
    path = snapshot_path(warehouse)
    inputs = raw.fingerprints(["po_order"])
    tables.write_partition(
        order_full_snapshot(raw.table("po_order"), day), path, "_pt", day, sort_by=("pur_id", "order_id"),
        comment="订单全量快照: live orders at the end of each date", column_comments=ORDER_SNAPSHOT_COMMENTS,
    )
    tables.note_inputs(raw.spark, path, [day], inputs)
    return tables.read_partition(raw.spark, path, ORDER_SNAPSHOT_SCHEMA, "_pt", day)


def backfill_order_snapshots(raw: RawLayer, warehouse: str, first, last, at_once: int = 10) -> list[dt.date]:
    """Write the snapshot partitions of ``[first, last]`` that are missing or older than the orders.

    ``at_once`` dates are computed in one pass and published with one write; dates
    without live orders get an empty partition.  A stopped backfill resumes with the
    dates not yet published, and orders delivered since make a date due again.
    """
    spark, path = raw.spark, snapshot_path(warehouse)
    first, last = as_date(first), as_date(last)
    inputs = raw.fingerprints(["po_order"])
    due = tables.outdated(spark, path, [first + dt.timedelta(days=i) for i in range((last - first).days + 1)], inputs)
    for days in (due[i : i + at_once] for i in range(0, len(due), at_once)):
        snap = order_snapshots_for_range(raw.table("po_order"), days[0], days[-1]).where(F.col("_pt").isin(days))
        snap = snap.repartitionByRange("_pt", "pur_id", "order_id").sortWithinPartitions("_pt", "pur_id", "order_id")
        tables.write_partitions(snap, path, "_pt", days)
        tables.note_inputs(spark, path, days, inputs)
    return due


def partition_summary(spark: SparkSession, path: str, schema: StructType, days: Iterable[dt.date]) -> DataFrame:
    """Rows, distinct tenants and amount per date of a snapshot table (0 for empty dates)."""
    days = sorted(days)
    data = tables.read_table(spark, path, schema, "_pt", days)
    agg = data.groupBy("_pt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("pur_id").alias("tenants"),
        F.sum("amount").cast("decimal(38,10)").alias("amount"),
    )
    cal = spark.createDataFrame([(d,) for d in days], "_pt DATE")
    out = cal.join(agg, "_pt", "left")
    return out.select(
        "_pt",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("tenants", F.lit(0)).cast("bigint").alias("tenants"),
        F.coalesce("amount", F.lit(0)).cast("decimal(38,10)").alias("amount"),
    )


def expire_snapshots(spark: SparkSession, path: str, as_of, days: int = RETENTION_DAYS) -> list[str]:
    """Retention: drop partitions with ``_pt + days <= as_of``.  Raw-layer tables are never passed here."""
    if "/ods/" in path:
        raise ValueError("raw-layer tables are not expired")
    return tables.expire(spark, path, "_pt", as_of, days)


def surviving_partitions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Each remaining partition with its row count (empty partitions count 0)."""
    days = [dt.date.fromisoformat(p) for p in tables.partitions(spark, path, "_pt")]
    cal = spark.createDataFrame([(d,) for d in days], "_pt DATE")
    counts = tables.read_table(spark, path, schema, "_pt").groupBy("_pt").agg(F.count(F.lit(1)).alias("rows"))
    return cal.join(counts, "_pt", "left").select("_pt", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


# ---- type normalisation ---------------------------------------------------------

def normal_type(t: DataType) -> DataType:
    """The warehouse's standard type for a source column of type ``t``."""
    if isinstance(t, (ByteType, ShortType, IntegerType)):
        return LongType()
    return DecimalType(30, 10) if isinstance(t, DecimalType) else t


def type_normalize(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast every column to the warehouse's standard types.

    Integers widen to bigint, decimals become decimal(30,10), timestamps are
    truncated to whole seconds, strings and dates stay; ``keep`` columns are
    business keys left as they are.
    """
    cols = []
    for f in df.schema.fields:
        col = F.col(f.name)
        t = f.dataType
        if f.name in keep:
            cols.append(col)
        elif isinstance(t, (ByteType, ShortType, IntegerType, LongType)):
            cols.append(col.cast("bigint").alias(f.name))
        elif isinstance(t, DecimalType):
            cols.append(col.cast(WAREHOUSE_DECIMAL).alias(f.name))
        elif isinstance(t, TimestampNTZType):
            # text keeps the wall-clock time; date_trunc would pass through the session's time zone
            cols.append(F.substring(col.cast("string"), 1, 19).cast("timestamp_ntz").alias(f.name))
        elif isinstance(t, TimestampType):
            cols.append(F.date_trunc("second", col).alias(f.name))
        else:
            cols.append(col)
    return df.select(*cols)
