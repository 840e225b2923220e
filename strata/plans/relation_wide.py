"""Wide tables built from declared relations alone.

A plan names the root table, the relations and what each joined table adds; everything
else follows: which way the relations are walked, in which order the tables join, and
which of several rows joins.  Relations can also be taken from the catalog.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import DEFAULT_BIZDATE, as_date
from strata.functions.cleaning import is_live, tenant_text
from strata.operators.latest import state_at_end_of
from strata.operators.modeling import Joined, Relation, wide_table
from strata.plans.catalog import relations_list
from strata.plans.ods import type_normalize
from strata.plans.raw import RawLayer
from strata.plans.warehouse import _setup
from strata.sources.schemas import GROUP_OF
from strata.storage import tables


class WidePlan(NamedTuple):
    name: str
    root: str
    relations: tuple[Relation, ...]
    joined: Mapping[str, Joined]


ORDER_WIDE = WidePlan(
    "dwd_po_relation_wide_df", "po_order_item",
    (
        Relation("po_order", "id", "po_order_item", "order_id", "1:n"),
        Relation("po_order", "id", "po_order_info", "order_id", "1:1"),
        Relation("po_order_item", "id", "po_item_detail", "order_item_id", "1:1"),
    ),
    {
        "po_order": Joined("po_order", ("id", "code", "status", "audit_status", "invoice_type", "amount", "freight_price", "create_time", "modify_time")),
        "po_order_info": Joined("info", ("id", "supplier_code", "supplier_name", "business_unit_name", "settle_company_name", "receiver_name")),
        "po_item_detail": Joined("detail", ("id", "name", "code", "materiel_category_code", "materiel_category_name", "unit_name", "brand")),
    },
)


def declared_relations(win: DataFrame, names: Collection[str]) -> list[Relation]:
    """The catalog's relations among a few tables."""
    among = relations_list(win).where(F.col("table_name").isin(*names) & F.col("target").isin(*names))
    complete = among.where("column_name is not null and target_column is not null and cardinality is not null")
    found = complete.select("table_name", "column_name", "target", "target_column", "cardinality").distinct()
    return [Relation(*r) for r in sorted(found.collect())]


def relation_wide(raw: RawLayer, plan: WidePlan, bizdate, group_of: Mapping[str, str] = GROUP_OF) -> DataFrame:
    """The plan's wide table as it stood at the end of the date, in warehouse types."""
    day = as_date(bizdate)
    groups = {group_of.get(t) for t in (plan.root, *plan.joined)}
    if len(groups) > 1 or None in groups:
        raise ValueError(f"{plan.name} joins tables of more than one business group: {sorted(map(str, groups))}")

    def live(table: str) -> DataFrame:
        return type_normalize(state_at_end_of(raw.table(table), day).where(is_live()).drop("pt", "is_deleted"))

    wide = wide_table(plan.root, {t: live(t) for t in (plan.root, *plan.joined)}, plan.relations, plan.joined)
    return wide.select(F.lit(day).alias("_pt"), tenant_text("purchaser_id").alias("pur_id"), "*")


def write_wide_table(raw: RawLayer, warehouse: str, plan: WidePlan, bizdate, group_of: Mapping[str, str] = GROUP_OF) -> DataFrame:
    """Overwrite partition ``_pt = bizdate`` of the plan's table only, and read it back."""
    wide, path = relation_wide(raw, plan, bizdate, group_of), f"{warehouse}/dwd/{plan.name}"
    tables.write_partition(wide, path, "_pt", as_date(bizdate), sort_by=("pur_id", "id"), comment=f"{plan.root} with all that it relates to")
    return tables.read_partition(raw.spark, path, wide.schema, "_pt", as_date(bizdate))


def run_wide_table_from_relations(spark: SparkSession, source_dir: str, bizdate=DEFAULT_BIZDATE, plan: WidePlan = ORDER_WIDE) -> DataFrame:
    return write_wide_table(*_setup(spark, source_dir), plan, bizdate)
