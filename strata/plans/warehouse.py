"""Runnable jobs of the warehouse, each taking ``(spark, source_dir)``.

``source_dir`` holds the delivered extracts (one Parquet table per source
table).  Outputs are written under the session's warehouse folder for that
source (see ``strata.config.warehouse_for``), and each job returns what it
stored, read back.  The business date defaults to ``DEFAULT_BIZDATE``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from strata.config import DEFAULT_BIZDATE, as_date, ensure_checkpoint_dir, warehouse_for
from strata.functions.cleaning import WAREHOUSE_DECIMAL, is_live, norm_code, tenant_text
from strata.operators.latest import state_at_end_of
from strata.plans import detail, ods, reports
from strata.plans.raw import RawLayer, from_extracts
from strata.sources.tables import read_table
from strata.storage import files, tables

SNAPSHOT_FIRST = dt.date(2026, 11, 1)
SNAPSHOT_LAST = dt.date(2026, 11, 30)


def _setup(spark: SparkSession, source_dir: str) -> tuple[RawLayer, str]:
    warehouse = warehouse_for(spark, source_dir)
    ensure_checkpoint_dir(spark, f"{warehouse}/_checkpoints")
    return from_extracts(spark, source_dir), warehouse


def _store_report(df: DataFrame, warehouse: str, layer: str, name: str, day: dt.date, sort_by=("pur_id",),
                  comments: dict | None = None, comment: str | None = None) -> DataFrame:
    """Overwrite partition ``_pt = day`` of a report table and read the partition back."""
    path = f"{warehouse}/{layer}/{name}"
    columns = df.columns
    written = tables.write_partition(df, path, "_pt", day, sort_by=sort_by, comment=comment, column_comments=comments)
    stored = df.sparkSession.read.parquet(written)
    return stored.select(*[F.lit(day).alias(c) if c == "_pt" else F.col(c) for c in columns])


# ---- detail layer ----------------------------------------------------------------

def run_dwd_po_item_wide_df(spark: SparkSession, source_dir: str, bizdate=DEFAULT_BIZDATE) -> DataFrame:
    """Build partition D of the order-line wide table."""
    raw, wh = _setup(spark, source_dir)
    return detail.po_columns(detail.build_po_item_wide(raw, wh, bizdate))


def run_dwd_ship_item_wide_df(spark: SparkSession, source_dir: str, bizdate=DEFAULT_BIZDATE) -> DataFrame:
    """Build partition D of the shipment-line wide table."""
    raw, wh = _setup(spark, source_dir)
    return detail.build_ship_item_wide(raw, wh, bizdate)


# ---- reports --------------------------------------------------------------------------

def _po_wide(spark, source_dir, bizdate):
    raw, wh = _setup(spark, source_dir)
    return raw, wh, detail.po_columns(detail.current_po_item_wide(raw, wh, bizdate))


def purchaser_category_sales(spark, source_dir, bizdate=DEFAULT_BIZDATE, threshold=reports.DEFAULT_THRESHOLD):
    """Summary report: amount, distinct orders and latest order time per tenant and category."""
    day = as_date(bizdate)
    _, wh, wide = _po_wide(spark, source_dir, day)
    out = reports.category_sales(wide, threshold)
    return _store_report(out, wh, "ads", "ads_purchaser_category_sales", day, sort_by=("pur_id", "category_name"))


def run_ads_purchaser_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchaser_category_sales(spark, source_dir)


def sales_detail_report(spark, source_dir, bizdate=DEFAULT_BIZDATE, categories: Sequence[str] = reports.DEFAULT_CATEGORIES):
    """Detail report of chosen categories, display names kept as column comments."""
    day = as_date(bizdate)
    _, wh, wide = _po_wide(spark, source_dir, day)
    out = reports.sales_detail(wide, categories)
    return _store_report(out, wh, "dws", "dws_sales_detail_report", day, sort_by=("pur_id", "order_item_id"),
                         comments={k: v for k, v in reports.SALES_DETAIL_LABELS.items() if k in out.columns},
                         comment="销售明细报表 sales detail report")


def run_dws_sales_detail_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_detail_report(spark, source_dir)


def run_ads_sales_kv_report(spark: SparkSession, source_dir: str, bizdate=DEFAULT_BIZDATE,
                            threshold=reports.DEFAULT_THRESHOLD) -> DataFrame:
    """Key-value form of the tenant and category sales summary."""
    day = as_date(bizdate)
    sales = purchaser_category_sales(spark, source_dir, day, threshold)
    _, wh = _setup(spark, source_dir)
    return _store_report(reports.sales_kv(sales), wh, "ads", "ads_sales_kv_report", day,
                         sort_by=("pur_id", "category_name", "metric"))


def run_dws_purchaser_month_metrics(spark: SparkSession, source_dir: str, bizdate=DEFAULT_BIZDATE) -> DataFrame:
    """Per tenant and order month: lines, orders, amount, quantity, average price."""
    day = as_date(bizdate)
    _, wh, wide = _po_wide(spark, source_dir, day)
    return _store_report(reports.tenant_month_metrics(wide), wh, "dws", "dws_purchaser_month_metrics", day,
                         sort_by=("pur_id", "order_month"))


def run_ads_top_categories_per_purchaser(spark: SparkSession, source_dir: str, bizdate=DEFAULT_BIZDATE,
                                         n: int = 3) -> DataFrame:
    """Top categories by sales amount per tenant."""
    day = as_date(bizdate)
    _, wh, wide = _po_wide(spark, source_dir, day)
    out = reports.top_categories(reports.category_sales(wide), n)
    return _store_report(out, wh, "ads", "ads_top_categories_per_purchaser", day, sort_by=("pur_id", "rank"))


def _fulfilment(spark, source_dir, day):
    raw, wh, wide = _po_wide(spark, source_dir, day)
    ship = detail.current_ship_item_wide(raw, wh, day)
    return wh, reports.order_fulfilment(wide, ship)


FULFILMENT_COLUMNS = ("_pt", "pur_id", "order_item_id", "order_id", "ordered_quantity", "shipped_quantity",
                      "shipment_lines", "open_quantity")


def run_ads_order_fulfilment(spark: SparkSession, source_dir: str, bizdate=DEFAULT_BIZDATE) -> DataFrame:
    """Cross-group report: ordered against shipped quantity per live order line."""
    day = as_date(bizdate)
    wh, f = _fulfilment(spark, source_dir, day)
    return _store_report(f.select(*FULFILMENT_COLUMNS), wh, "ads", "ads_order_fulfilment", day,
                         sort_by=("pur_id", "order_item_id"))


def run_ads_supplier_on_time_rate(spark: SparkSession, source_dir: str, bizdate=DEFAULT_BIZDATE) -> DataFrame:
    """On-time delivery rate per supplier and arrival month, from the shipment detail table."""
    day = as_date(bizdate)
    raw, wh = _setup(spark, source_dir)
    ship = detail.current_ship_item_wide(raw, wh, day)
    return _store_report(reports.supplier_on_time_rate(ship), wh, "ads", "ads_supplier_on_time_rate", day,
                         sort_by=("supplier_id", "arrive_month"))


def run_supplier_fulfilment_summary(spark: SparkSession, source_dir: str, bizdate=DEFAULT_BIZDATE) -> DataFrame:
    """Per supplier: open, fully shipped and over-shipped lines and quantity shipped."""
    _, f = _fulfilment(spark, source_dir, as_date(bizdate))
    return reports.supplier_fulfilment(f)


def run_approx_distinct_suppliers_per_category(spark: SparkSession, source_dir: str,
                                               bizdate=DEFAULT_BIZDATE) -> DataFrame:
    """Estimated distinct suppliers per product category."""
    _, _, wide = _po_wide(spark, source_dir, as_date(bizdate))
    return reports.approx_suppliers_per_category(wide)


def run_approx_line_amount_quantiles(spark: SparkSession, source_dir: str, bizdate=DEFAULT_BIZDATE) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per tenant."""
    _, _, wide = _po_wide(spark, source_dir, as_date(bizdate))
    return reports.approx_amount_quantiles(wide)


def document_union(orders: DataFrame, ship_headers: DataFrame, bizdate) -> DataFrame:
    """Live order headers and shipment headers at the end of a date, tagged by source."""
    day = as_date(bizdate)
    cols = ["id", "purchaser_id", "supplier_id", "code", "status", "amount", "currency", "create_time",
            "is_deleted", "modify_time"]
    parts = []
    for name, df in (("po_order", orders), ("ship_header", ship_headers)):
        live = state_at_end_of(df.select(*cols), day).where(is_live())
        parts.append(live.select(
            F.lit(name).alias("source"),
            F.col("id").alias("doc_id"),
            tenant_text("purchaser_id").alias("pur_id"),
            "supplier_id",
            "code",
            norm_code("status").alias("status"),
            F.col("amount").cast(WAREHOUSE_DECIMAL).alias("amount"),
            norm_code("currency").alias("currency"),
            "create_time",
        ))
    return parts[0].unionByName(parts[1], allowMissingColumns=True)


def run_po_ship_document_union(spark: SparkSession, source_dir: str, bizdate=DEFAULT_BIZDATE) -> DataFrame:
    raw, _ = _setup(spark, source_dir)
    return document_union(raw.table("po_order"), raw.table("ship_header"), bizdate)


def add_creator_name(spark: SparkSession, source_dir: str, bizdate=DEFAULT_BIZDATE,
                     categories: Sequence[str] = reports.DEFAULT_CATEGORIES) -> DataFrame:
    """Add ``creator_name`` to the detail table first, then to the detail report, reloading date D.

    Partitions written before the change read the new column as NULL.
    """
    day = as_date(bizdate)
    raw, wh = _setup(spark, source_dir)
    wide = detail.build_po_item_wide(raw, wh, day, with_creator=True)
    out = reports.sales_detail(wide, categories, extra=("creator_name",))
    return _store_report(out, wh, "dws", "dws_sales_detail_report", day, sort_by=("pur_id", "order_item_id"),
                         comments={k: v for k, v in reports.SALES_DETAIL_LABELS.items() if k in out.columns})


def run_report_add_creator_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return add_creator_name(spark, source_dir)


# ---- raw layer and snapshots -----------------------------------------------------------

def run_ods_daily_load(spark: SparkSession, source_dir: str, day=DEFAULT_BIZDATE) -> DataFrame:
    """Load one extract day of the six source tables into the raw layer and report it."""
    raw, wh = _setup(spark, source_dir)
    return ods.ods_daily_load(raw, wh, day)


def run_order_current_state_merge(spark: SparkSession, source_dir: str, day=DEFAULT_BIZDATE) -> DataFrame:
    raw, wh = _setup(spark, source_dir)
    return ods.merge_current_state(raw, wh, "po_order", day)


def run_order_item_current_state_merge(spark: SparkSession, source_dir: str, day=DEFAULT_BIZDATE) -> DataFrame:
    raw, wh = _setup(spark, source_dir)
    return ods.merge_current_state(raw, wh, "po_order_item", day)


def run_order_full_snapshot_df(spark: SparkSession, source_dir: str, bizdate=DEFAULT_BIZDATE) -> DataFrame:
    raw, wh = _setup(spark, source_dir)
    return ods.write_order_snapshot(raw, wh, bizdate)


def run_ads_tenant_order_status_mix(spark: SparkSession, source_dir: str, bizdate=DEFAULT_BIZDATE) -> DataFrame:
    """Live orders and amount per tenant and status on a date, from the order snapshot table."""
    day = as_date(bizdate)
    raw, wh = _setup(spark, source_dir)
    snapshot = ods.write_order_snapshot(raw, wh, day)
    return _store_report(reports.tenant_status_mix(snapshot), wh, "ads", "ads_tenant_order_status_mix", day,
                         sort_by=("pur_id", "status"))


def run_order_item_increment_di(spark: SparkSession, source_dir: str, bizdate=DEFAULT_BIZDATE) -> DataFrame:
    day = as_date(bizdate)
    raw, wh = _setup(spark, source_dir)
    path = f"{wh}/dwd/{ods.ITEM_INCREMENT}"
    tables.write_partition(ods.order_item_increment(raw.table("po_order_item"), day), path, "_pt", day,
                           sort_by=("pur_id", "order_item_id"), comment="订单行增量: order-line changes per day")
    return tables.read_partition(spark, path, ods.ITEM_INCREMENT_SCHEMA, "_pt", day)


def run_snapshot_backfill(spark: SparkSession, source_dir: str, first=SNAPSHOT_FIRST, last=SNAPSHOT_LAST) -> DataFrame:
    """Backfill the order full snapshot for every date of a range; report each date."""
    first, last = as_date(first), as_date(last)
    raw, wh = _setup(spark, source_dir)
    ods.backfill_order_snapshots(raw, wh, first, last)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    return ods.partition_summary(spark, ods.snapshot_path(wh), ods.ORDER_SNAPSHOT_SCHEMA, days)


def run_snapshot_ttl_expire(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_LAST,
                            days: int = ods.RETENTION_DAYS) -> DataFrame:
    """Build the month of order snapshots, expire past retention, report what remains."""
    raw, wh = _setup(spark, source_dir)
    ods.backfill_order_snapshots(raw, wh, SNAPSHOT_FIRST, SNAPSHOT_LAST)
    path = ods.snapshot_path(wh)
    ods.expire_snapshots(spark, path, as_of, days)
    return ods.surviving_partitions(spark, path, ods.ORDER_SNAPSHOT_SCHEMA)


def clean_up(spark: SparkSession, warehouse: str, grace: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Remove replaced versions from all dated tables of the warehouse and report each partition that had some.

    ``removed`` counts versions that this process had written and took away;
    ``left`` names the folders of earlier runs, for the storage's own clean-up.
    """
    rows = []
    for layer in ("ods", "dim", "dwd", "dws", "ads", "validation"):
        for name in sorted(files.list_dirs(spark, f"{warehouse}/{layer}")):
            column = "pt" if layer == "ods" else "_pt"
            rows += [(name, *r) for r in tables.remove_replaced(spark, f"{warehouse}/{layer}/{name}", column, grace)]
    return spark.createDataFrame(rows, "table_name string, partition string, removed int, left array<string>")


def run_stored_version_cleanup(spark: SparkSession, source_dir: str, days: int = ods.RETENTION_DAYS) -> DataFrame:
    """Nightly upkeep of the order snapshots: write the last days again, which late orders changed, and remove what that replaced."""
    raw, wh = _setup(spark, source_dir)
    ods.backfill_order_snapshots(raw, wh, SNAPSHOT_FIRST, SNAPSHOT_LAST)
    for i in range(days):
        ods.write_order_snapshot(raw, wh, SNAPSHOT_LAST - dt.timedelta(days=i))
    return clean_up(spark, wh, dt.timedelta(0))


def run_ods_type_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-line extract cast to warehouse types, business keys kept."""
    return ods.type_normalize(read_table(spark, source_dir, "po_order_item"), keep=("id", "order_id"))


# ---- the daily build ---------------------------------------------------------------------

DERIVED_STEPS = (
    "dwd_po_item_wide_df",
    "dwd_ship_item_wide_df",
    "ads_purchaser_category_sales",
    "dws_sales_detail_report",
    "ads_order_fulfilment",
)
DERIVED_PATHS = {
    "dwd_po_item_wide_df": "dwd/dwd_po_item_wide_df",
    "dwd_ship_item_wide_df": "dwd/dwd_ship_item_wide_df",
    "ads_purchaser_category_sales": "ads/ads_purchaser_category_sales",
    "dws_sales_detail_report": "dws/dws_sales_detail_report",
    "ads_order_fulfilment": "ads/ads_order_fulfilment",
}


def daily_build(spark: SparkSession, source_dir: str, bizdate=DEFAULT_BIZDATE) -> DataFrame:
    """Run the whole daily warehouse for one business date.

    Order: raw loads (day D, plus any extract day the raw layer still lacks),
    then the two detail tables read from the raw layer, then the reports
    read from the detail layer, then retention of the five derived tables.
    Each finished step leaves a marker, so a restart after a failure resumes
    at the first unfinished step; a run that finished starts over, and since
    every step overwrites partition D only, reruns are idempotent.
    """
    day = as_date(bizdate)
    src, wh = _setup(spark, source_dir)
    runs = f"{wh}/_runs/daily_build/{day.isoformat()}"
    state = files.read_json(spark, f"{runs}/state.json") or {"run": 0, "done": [], "finished": True}
    if state.get("finished"):
        state = {"run": state["run"] + 1, "done": [], "finished": False}
        files.write_json(spark, f"{runs}/state.json", state)

    def step(name, fn):
        if name in state["done"]:
            return
        fn()
        state["done"].append(name)
        files.write_json(spark, f"{runs}/state.json", state)

    raw = RawLayer(spark, source_dir=source_dir, warehouse=wh)
    step("ods_daily_load", lambda: ods.ods_catch_up(src, wh, day))
    step("dwd_po_item_wide_df", lambda: detail.build_po_item_wide(raw, wh, day))
    step("dwd_ship_item_wide_df", lambda: detail.build_ship_item_wide(raw, wh, day))

    def wide():
        return detail.po_columns(detail.read_po_item_wide(spark, wh, day))

    def ship():
        return tables.read_partition(spark, detail.detail_path(wh, detail.SHIP_ITEM_WIDE),
                                     detail.SHIP_ITEM_WIDE_SCHEMA, "_pt", day)

    step("ads_purchaser_category_sales", lambda: _store_report(
        reports.category_sales(wide(), reports.DEFAULT_THRESHOLD), wh, "ads", "ads_purchaser_category_sales", day,
        sort_by=("pur_id", "category_name")))
    step("dws_sales_detail_report", lambda: _store_report(
        reports.sales_detail(wide()), wh, "dws", "dws_sales_detail_report", day, sort_by=("pur_id", "order_item_id"),
        comments={k: v for k, v in reports.SALES_DETAIL_LABELS.items() if k in reports.SALES_DETAIL_COLUMNS}))
    step("ads_order_fulfilment", lambda: _store_report(
        reports.order_fulfilment(wide(), ship()).select(*FULFILMENT_COLUMNS), wh, "ads", "ads_order_fulfilment",
        day, sort_by=("pur_id", "order_item_id")))
    step("expire", lambda: [ods.expire_snapshots(spark, f"{wh}/{p}", day) for p in DERIVED_PATHS.values()])
    state["finished"] = True
    files.write_json(spark, f"{runs}/state.json", state)

    parts = []
    for name in DERIVED_STEPS:
        part = tables.read_partition(spark, f"{wh}/{DERIVED_PATHS[name]}", StructType([StructField("_pt", DateType())]), "_pt", day)
        parts.append(part.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(day).alias("_pt"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_warehouse_daily_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_build(spark, source_dir)
