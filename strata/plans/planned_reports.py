"""Detail reports built from a plan: checked, carried up through the layers, and recorded.

A plan names the report, its business group and its fields.  Fields that the group's
detail table lacks are added to it first, so a report never reads raw tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import DEFAULT_BIZDATE, as_date
from strata.functions.cleaning import ORDER_STATUS_LABELS, UNKNOWN_LABEL, decode, norm_code
from strata.plans import detail, ods
from strata.plans.catalog import built_table_entry
from strata.plans.living_catalog import CatalogStore
from strata.plans.raw import RawLayer
from strata.plans.warehouse import _setup, _store_report
from strata.sources.schemas import GROUP_OF, SOURCE_DDL, flat_schema

TECHNICAL = ("pt", "is_deleted")  # columns of the load, which reports leave out


class PlanError(ValueError):
    """The plan asks for something that the warehouse's rules or tables don't allow."""


class ReportPlan(NamedTuple):
    name: str
    group: str
    fields: tuple[str, ...]  # "<table>.<column>"
    decoded: Mapping[str, str]  # name of a label column -> the field with its code
    source: str = detail.PO_ITEM_WIDE

    def check(self) -> None:
        """Refuse reports on raw tables, mixed business groups and unknown fields."""
        if not self.name.startswith(("dws_", "ads_")) or not self.source.startswith("dwd_"):
            raise PlanError(f"{self.name} must be a report table on a detail table, not on {self.source}")
        asked = [*self.fields, *self.decoded.values()]
        groups = {GROUP_OF.get(f.partition(".")[0], "unknown") for f in asked} | {GROUP_OF["po_order_item"]}
        if groups != {self.group}:
            raise PlanError(f"the detail table of {self.name} would mix business groups: {sorted(groups | {self.group})}")
        known = {f for t in detail.FIELD_TABLES for f in every_field(t)}
        unknown = [f for f in asked if f not in known]
        if unknown:
            raise PlanError(f"unknown fields: {unknown}")


def every_field(table: str) -> tuple[str, ...]:
    return tuple(f"{table}.{c}" for c in flat_schema(SOURCE_DDL[table]).fieldNames() if c not in TECHNICAL)


ORDER_DETAIL = ReportPlan(
    "dws_po_order_detail_df", "po", every_field("po_order_item") + every_field("po_order"),
    {"status_desc": "po_order_item.status", "po_order_status_desc": "po_order.status"},
)


def report_name(field: str) -> str:
    """Columns of the line keep their names, those of the order follow its table's name."""
    table, _, column = field.partition(".")
    return column if table == "po_order_item" else f"{table}_{column}"


def planned_report(wide: DataFrame, plan: ReportPlan) -> DataFrame:
    fields = [F.col(detail.field_column(f)).alias(report_name(f)) for f in plan.fields]
    labels = [decode(norm_code(detail.field_column(f)), ORDER_STATUS_LABELS, UNKNOWN_LABEL).alias(name) for name, f in plan.decoded.items()]
    return wide.select("_pt", "pur_id", *fields, *labels)


def build_report(spark: SparkSession, source_dir: str, plan: ReportPlan = ORDER_DETAIL, bizdate=DEFAULT_BIZDATE) -> DataFrame:
    """Check the plan, bring the raw and the detail layer up to date, write the report and record both tables."""
    plan.check()
    day = as_date(bizdate)
    extracts, wh = _setup(spark, source_dir)
    ods.ods_catch_up(extracts, wh, day)
    raw = RawLayer(spark, source_dir=source_dir, warehouse=wh)
    wide = detail.current_po_item_wide(raw, wh, day, tuple(dict.fromkeys([*plan.fields, *plan.decoded.values()])))
    has = detail.PoWideColumns.stored(spark, detail.detail_path(wh, detail.PO_ITEM_WIDE))
    report = planned_report(wide, plan)
    comments = {"_pt": "业务日期 business date", "pur_id": "租户 tenant"}
    comments |= {report_name(f): f"{f} at the end of the business date" for f in plan.fields}
    comments |= {name: f"label of {f}" for name, f in plan.decoded.items()}
    summary = f"{plan.name}: planned detail report of business group {plan.group}"
    out = _store_report(report, wh, plan.name.partition("_")[0], plan.name, day, sort_by=("pur_id",), comments=comments, comment=summary)
    group = f"订单业务单元-{plan.group}"
    entries = built_table_entry(
        spark, plan.source, "DWD", has.schema(), has.comments(), "ods_po_order_item", ["ods_po_order", "ods_po_item_detail"], group, detail.PO_ITEM_WIDE_COMMENT
    ).unionByName(built_table_entry(spark, plan.name, plan.name.partition("_")[0].upper(), report.schema, comments, plan.source, [], group, summary))
    CatalogStore(spark, wh).record(entries)
    return out


def run_report_build_from_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_report(spark, source_dir)
