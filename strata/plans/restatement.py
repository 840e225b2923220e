"""Correction of published detail partitions after late rows.

An extract day carries changes of earlier dates too.  Only order lines that such a row
can touch are computed twice, without and with the new day, for all past dates in one
pass.  Dates on which a row differs are rebuilt together, with one write, and the
stored reports of those dates follow.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import as_date
from strata.functions.cleaning import day_start
from strata.plans import detail, reports
from strata.plans.raw import RawLayer
from strata.plans.warehouse import FULFILMENT_COLUMNS, SNAPSHOT_FIRST, _setup
from strata.storage import tables
from strata.storage.scratch import Scratch

EXTRACT_DATE = dt.date(2026, 11, 20)


def touched_lines(items: DataFrame, orders: DataFrame, details: DataFrame, extract: dt.date, last: dt.date) -> DataFrame:
    """``id`` of the order lines whose state up to ``last`` the extract day can change."""
    new = F.col("pt") == F.lit(extract)
    late = new & (F.col("modify_time") < day_start(last + dt.timedelta(days=1)))
    moved = orders.where(late).select(F.col("id").alias("order_id")).distinct()
    of_orders = items.join(moved, "order_id", "left_semi").select("id")
    # a product's latest row counts for every date
    of_products = details.where(new).select(F.col("order_item_id").alias("id"))
    return items.where(late).select("id").union(of_orders).union(of_products).distinct()


def restated_rows(raw: RawLayer, extract: dt.date, first: dt.date, scratch: Scratch) -> DataFrame:
    """Rows of the order-line wide table that differ without and with the extract day, for each date up to two days before it."""
    last = extract - dt.timedelta(days=2)
    items, orders, details = (raw.table(t).where(F.col("pt") <= F.lit(extract)) for t in ("po_order_item", "po_order", "po_item_detail"))
    lines = scratch.cut(touched_lines(items, orders, details, extract, last))
    items = scratch.cut(items.join(lines, "id", "left_semi"))
    orders = scratch.cut(orders.join(items.select(F.col("order_id").alias("id")), "id", "left_semi"))
    details = scratch.cut(details.join(lines.select(F.col("id").alias("order_item_id")), "order_item_id", "left_semi"))

    def side(name: str, until: dt.date) -> DataFrame:
        known = [df.where(F.col("pt") <= F.lit(until)) for df in (items, orders, details)]
        wide = detail.po_item_wide(*known, last, first=first)
        return wide.select("_pt", "order_item_id", F.struct(*wide.columns).alias(name))

    both = side("old", extract - dt.timedelta(days=1)).join(side("new", extract), ["_pt", "order_item_id"], "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "_pt", "order_item_id", change.alias("change"), F.col("old.item_total_amount").alias("old_amount"), F.col("new.item_total_amount").alias("new_amount")
    )


def rebuild_dates(raw: RawLayer, warehouse: str, extract: dt.date, days: list[dt.date]) -> None:
    """Replace the detail partitions ``days`` by their full build from the extracts up to ``extract``, in one pass."""
    path = detail.detail_path(warehouse, detail.PO_ITEM_WIDE)
    has = detail.PoWideColumns.stored(raw.spark, path)
    known = [raw.table(t).where(F.col("pt") <= F.lit(extract)) for t in ("po_order_item", "po_order", "po_item_detail")]
    wide = detail.po_item_wide(*known, days[-1], raw.table("sys_user") if has.creator else None, has.fields, first=days[0])
    wide = wide.where(F.col("_pt").isin(days)).repartitionByRange("_pt", "pur_id", "order_item_id").sortWithinPartitions("_pt", "pur_id", "order_item_id")
    tables.write_partitions(wide, path, "_pt", days)
    tables.note_inputs(raw.spark, path, days, has.inputs(raw) | {"extracts until": extract.isoformat()})


def refresh_reports(raw: RawLayer, warehouse: str, days: list[dt.date]) -> None:
    """Rebuild the stored reports of the dates from their corrected detail partitions."""

    def fulfilment(wide: DataFrame, day: dt.date) -> DataFrame:
        return reports.order_fulfilment(wide, detail.current_ship_item_wide(raw, warehouse, day)).select(*FULFILMENT_COLUMNS)

    made: dict[str, Callable[[DataFrame, dt.date], DataFrame]] = {
        "ads/ads_purchaser_category_sales": lambda wide, _: reports.category_sales(wide, reports.DEFAULT_THRESHOLD),
        "dws/dws_sales_detail_report": lambda wide, _: reports.sales_detail(wide),
        "ads/ads_order_fulfilment": fulfilment,
    }
    for name, rows in made.items():
        stored = set(tables.partitions(raw.spark, f"{warehouse}/{name}", "_pt"))
        for day in (d for d in days if d.isoformat() in stored):
            wide = detail.po_columns(detail.read_po_item_wide(raw.spark, warehouse, day))
            tables.write_partition(rows(wide, day), f"{warehouse}/{name}", "_pt", day, sort_by=("pur_id",))


def restate(raw: RawLayer, warehouse: str, extract=EXTRACT_DATE, first=SNAPSHOT_FIRST) -> DataFrame:
    """Correct all past dates that the extract day's late rows touch, and list every published row that changed.

    The list is stored as partition ``extract`` of its own table once everything is
    corrected, so a run that was stopped does the rest when it is repeated.
    """
    extract, first = as_date(extract), as_date(first)
    path = f"{warehouse}/validation/po_item_restatement"
    with Scratch(raw.spark) as scratch:
        changed = scratch.cut(restated_rows(raw, extract, first, scratch))
        days = sorted(r["_pt"] for r in changed.select("_pt").distinct().collect())
        if days:
            rebuild_dates(raw, warehouse, extract, days)
            refresh_reports(raw, warehouse, days)
        tables.write_partition(changed, path, "extract", extract, sort_by=("_pt", "order_item_id"))
    schema = changed.schema.add("extract", "date")
    return tables.read_partition(raw.spark, path, schema, "extract", extract).drop("extract")


def run_late_change_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    return restate(*_setup(spark, source_dir))
