"""Streaming jobs of the raw layer and their running reports.

Each job reads an extract as an append-only file stream, applies every
micro-batch with an idempotent sink (see ``strata.streaming.sinks``) and
keeps its progress in a checkpoint next to its tables, so stopping and
restarting at any point gives the same final tables as one uninterrupted
run.  ``trigger(availableNow=True)`` processes what has arrived and stops;
a long-running deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import DateType, IntegerType, LongType

from strata.config import ensure_checkpoint_dir, warehouse_for
from strata.functions.cleaning import is_live
from strata.sources.schemas import schema_of
from strata.sources.tables import table_path
from strata.storage import tables
from strata.streaming import sinks

DEFAULT_ALLOWED_LAG = 2
STATE_BUCKETS = 64


def _paths(warehouse: str, job: str) -> tuple[str, str]:
    root = f"{warehouse}/streams/{job}"
    return root, f"{root}/_checkpoint"


# ---- raw-layer dedup ---------------------------------------------------------------

def extract_dedup(spark: SparkSession, source: str, warehouse: str, max_files: int | None = None) -> DataFrame:
    """Stream the order-header extract into the raw layer, each (id, modify_time) once."""
    root, cp = _paths(warehouse, "ods_po_order_stream")
    target = f"{root}/table"
    schema = schema_of("po_order")

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("change_date", F.to_date("modify_time"))
        sinks.append_new(keyed, target, ["id", "modify_time"], "change_date")

    sinks.run_available(sinks.stream_of(spark, source, schema, max_files), handle, cp)
    stored = sinks.appended(spark, target, schema_of("po_order").add("change_date", DateType()))
    return stored.select(*schema.fieldNames())


# ---- running changes per tenant and day ---------------------------------------------

CHANGE_COLS = ("id", "modify_time", "purchaser_id", "is_deleted")


def tenant_daily_changes(spark: SparkSession, source: str, warehouse: str, max_files: int | None = None) -> DataFrame:
    """Running count of order-line changes per tenant and change date.

    Distinct changes are appended to a change table partitioned by change
    date; after each batch the counts of the dates it touched are rebuilt
    from that table, so days-late rows are counted and repeats never are.
    """
    root, cp = _paths(warehouse, "tenant_daily_changes")
    changes, result = f"{root}/changes", f"{root}/result"
    change_schema = schema_of("po_order_item")
    change_schema = type(change_schema)([change_schema[c] for c in CHANGE_COLS]).add("change_date", DateType())
    result_schema = type(change_schema)([change_schema["purchaser_id"]]).add("changes", LongType()).add(
        "lines", LongType()).add("deletions", LongType()).add("change_date", DateType())

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select(*CHANGE_COLS).withColumn("change_date", F.to_date("modify_time"))
        touched = sinks.append_new(keyed, changes, ["id", "modify_time"], "change_date")
        if not touched:
            return
        days = sinks.appended(spark, changes, change_schema).where(F.col("change_date").isin(touched))
        counts = days.groupBy("purchaser_id", "change_date").agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_distinct("id").alias("lines"),
            F.count_if(F.col("is_deleted") == 1).alias("deletions"),
        )
        tables.write_partitions(counts, result, "change_date", [d for d in touched if d is not None])

    sinks.run_available(sinks.stream_of(spark, source, schema_of("po_order_item"), max_files), handle, cp)
    out = tables.read_table(spark, result, result_schema, "change_date")
    return out.select("purchaser_id", "change_date", "changes", "lines", "deletions")


# ---- arrivals per supplier and day --------------------------------------------------------

ARRIVAL_COLS = ("id", "supplier_id", "arrive_time", "estimated_arrive_time")


def shipment_arrivals(spark: SparkSession, source: str, warehouse: str, max_files: int | None = None) -> DataFrame:
    """Running count of arrived and on-time shipments per supplier and arrival date."""
    root, cp = _paths(warehouse, "shipment_arrivals_daily")
    arrived, result = f"{root}/arrived", f"{root}/result"
    hs = schema_of("ship_header")
    arrived_schema = type(hs)([hs[c] for c in ARRIVAL_COLS]).add("arrive_date", DateType())
    result_schema = type(hs)([hs["supplier_id"]]).add("arrived", LongType()).add("on_time", LongType()).add("arrive_date", DateType())

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("arrive_time").isNotNull() & is_live()).select(*ARRIVAL_COLS).withColumn(
            "arrive_date", F.to_date("arrive_time")
        )
        touched = sinks.append_new(rows, arrived, ["id"], "arrive_date")
        if not touched:
            return
        days = sinks.appended(spark, arrived, arrived_schema).where(F.col("arrive_date").isin(touched))
        on_time = F.coalesce(F.col("arrive_time") <= F.col("estimated_arrive_time"), F.lit(False))
        counts = days.groupBy("supplier_id", "arrive_date").agg(
            F.count_distinct("id").alias("arrived"),
            F.count_distinct(F.when(on_time, F.col("id"))).alias("on_time"),
        )
        tables.write_partitions(counts, result, "arrive_date", [d for d in touched if d is not None])

    sinks.run_available(sinks.stream_of(spark, source, hs, max_files), handle, cp)
    out = tables.read_table(spark, result, result_schema, "arrive_date")
    return out.select("supplier_id", "arrive_date", "arrived", "on_time")


# ---- current state of order lines ------------------------------------------------------------

def item_current_state(spark: SparkSession, source: str, warehouse: str, max_files: int | None = None,
                       buckets: int = STATE_BUCKETS) -> DataFrame:
    """Current-state order-line table kept up to date from the stream.

    The table is split into hash buckets of the line id; each batch rebuilds
    only the buckets it touches with the latest change per id, so a late
    row never replaces a newer one and a replayed batch changes nothing.
    """
    root, cp = _paths(warehouse, "order_item_current_state")
    target = f"{root}/table"
    schema = schema_of("po_order_item")

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int"))
        sinks.upsert_latest(keyed, target, ["id"], ["modify_time"], "bucket")

    sinks.run_available(sinks.stream_of(spark, source, schema, max_files), handle, cp)
    stored = tables.read_table(spark, target, schema_of("po_order_item").add("bucket", IntegerType()), "bucket")
    return stored.select(*schema_of("po_order_item").fieldNames())


# ---- late-row quarantine ----------------------------------------------------------------------

def late_row_quarantine(spark: SparkSession, source: str, warehouse: str, allowed_lag: int = DEFAULT_ALLOWED_LAG,
                        max_files: int | None = None) -> DataFrame:
    """Route order lines into the raw layer, or into quarantine when extracted too late.

    Each batch is published under its own batch id in both tables, replacing
    an earlier attempt of the same batch, so every row lands exactly once.
    """
    root, cp = _paths(warehouse, f"late_row_routes_lag{allowed_lag}")
    ods, quarantine = f"{root}/ods", f"{root}/quarantine"
    schema = schema_of("po_order_item")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lagged = batch.withColumn("lag_days", F.datediff("pt", F.to_date("modify_time")).cast("int"))
        late = F.col("lag_days") > F.lit(allowed_lag)
        sinks.publish_batch(lagged.where(~late | F.col("lag_days").isNull()).drop("lag_days"), ods, batch_id)
        sinks.publish_batch(lagged.where(late), quarantine, batch_id)

    sinks.run_available(sinks.stream_of(spark, source, schema, max_files), handle, cp)
    on_time = sinks.published_batches(spark, ods, schema)
    late_rows = sinks.published_batches(spark, quarantine, schema_of("po_order_item").add("lag_days", IntegerType()))
    a = on_time.select("id", "modify_time", "pt", F.datediff("pt", F.to_date("modify_time")).cast("int").alias("lag_days"),
                       F.lit("ods").alias("target"))
    b = late_rows.select("id", "modify_time", "pt", "lag_days", F.lit("quarantine").alias("target"))
    return a.unionByName(b)


# ---- runnable jobs ---------------------------------------------------------------------------

def _setup(spark: SparkSession, source_dir: str) -> str:
    wh = warehouse_for(spark, source_dir)
    ensure_checkpoint_dir(spark, f"{wh}/_checkpoints")
    return wh


def run_stream_extract_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract_dedup(spark, table_path(source_dir, "po_order"), _setup(spark, source_dir))


def run_stream_tenant_daily_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return tenant_daily_changes(spark, table_path(source_dir, "po_order_item"), _setup(spark, source_dir))


def run_stream_shipment_arrivals_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipment_arrivals(spark, table_path(source_dir, "ship_header"), _setup(spark, source_dir))


def run_order_item_stream_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return item_current_state(spark, table_path(source_dir, "po_order_item"), _setup(spark, source_dir))


def run_late_row_stream_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_row_quarantine(spark, table_path(source_dir, "po_order_item"), _setup(spark, source_dir))
