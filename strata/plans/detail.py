"""Detail layer (DWD): one cleaned wide table per business group and day.

Each wide table holds the live records as they stood at the end of the
business date: the latest change before midnight from any extract (late rows
count), soft-deleted records removed, codes decoded, money cast to warehouse
types, ``_pt`` first and the tenant key ``pur_id`` second.  Files are sorted
by tenant.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.config import as_date
from strata.functions.cleaning import (
    ORDER_STATUS_LABELS,
    RECEIVE_STATUS_LABELS,
    UNKNOWN_LABEL,
    WAREHOUSE_DECIMAL,
    decode,
    is_live,
    line_amount,
    next_day_start,
    norm_code,
    tax_rate,
    tenant_text,
    whole_quantity,
)
from strata.operators.latest import latest_per_key, state_at_end_of, states_over
from strata.plans.ods import normal_type, type_normalize
from strata.plans.raw import RawLayer
from strata.sources.schemas import flat_schema, schema_of
from strata.storage import tables
from strata.storage.scratch import Scratch

PO_ITEM_WIDE = "dwd_po_item_wide_df"
SHIP_ITEM_WIDE = "dwd_ship_item_wide_df"

PO_ITEM_WIDE_SCHEMA = flat_schema(
    "_pt DATE, pur_id STRING, order_item_id BIGINT, order_id BIGINT, supplier_id BIGINT, product_id BIGINT, "
    "product_name STRING, category_name STRING, order_status STRING, order_status_desc STRING, quantity BIGINT, "
    "price DECIMAL(30,10), item_total_amount DECIMAL(18,2), order_time TIMESTAMP_NTZ"
)
PO_ITEM_WIDE_COMMENTS = {
    "_pt": "业务日期 business date",
    "pur_id": "租户 tenant (purchaser id)",
    "order_item_id": "订单行ID order line id",
    "order_id": "订单ID order id",
    "supplier_id": "供应商ID supplier id",
    "product_id": "商品ID product id",
    "product_name": "商品名称 product name",
    "category_name": "物料类目 product category, trimmed and lower-cased",
    "order_status": "订单状态码 order status code",
    "order_status_desc": "订单状态 order status label",
    "quantity": "数量 whole quantity",
    "price": "含税单价 unit price including tax",
    "item_total_amount": "行金额 line amount = price x quantity",
    "order_time": "下单时间 order creation time",
    "creator_name": "下单人 order creator name",
}
PO_ITEM_WIDE_COMMENT = "订单行宽表: live order lines with their order header and product, one partition per business date"

# Tables whose columns can be added to the order-line wide table, with their names in its joins.
FIELD_TABLES = {"po_order_item": "l", "po_order": "o"}

PO_INPUTS = ("po_order_item", "po_order", "po_item_detail")
SHIP_INPUTS = ("ship_item", "ship_header")
SHIP_ITEM_WIDE_SCHEMA = flat_schema(
    "_pt DATE, pur_id STRING, shipment_item_id BIGINT, shipments_id BIGINT, order_id BIGINT, order_item_id BIGINT, "
    "supplier_id BIGINT, send_count DECIMAL(30,10), tax_rate DECIMAL(30,10), ship_status STRING, "
    "receive_status_desc STRING, send_time TIMESTAMP_NTZ, estimated_arrive_time TIMESTAMP_NTZ, "
    "arrive_time TIMESTAMP_NTZ"
)
SHIP_ITEM_WIDE_COMMENTS = {
    "_pt": "业务日期 business date",
    "pur_id": "租户 tenant (purchaser id)",
    "shipment_item_id": "发货行ID shipment line id",
    "shipments_id": "发货单ID shipment id",
    "order_id": "订单ID order id",
    "order_item_id": "订单行ID order line id",
    "supplier_id": "供应商ID supplier id",
    "send_count": "发货数量 quantity shipped",
    "tax_rate": "税率 tax rate as a fraction",
    "ship_status": "发货单状态 shipment status code",
    "receive_status_desc": "收货状态 receive status label",
    "send_time": "发货时间 send time",
    "estimated_arrive_time": "预计到达时间 estimated arrival",
    "arrive_time": "到达时间 arrival time",
}
SHIP_ITEM_WIDE_COMMENT = "发货行宽表: live shipment lines with their shipment header, one partition per business date"


def po_item_wide(
    items: DataFrame,
    orders: DataFrame,
    details: DataFrame,
    bizdate,
    users: DataFrame | None = None,
    fields: Sequence[str] = (),
    first=None,
) -> DataFrame:
    """Order-line wide table for one business date, or for all dates from ``first`` to it in one pass.

    With ``users`` the order creator's name is added as ``creator_name``.  ``fields``
    are further columns of the line or the order, named ``<table>.<column>``; they keep
    their values and take the warehouse's standard types.
    Joins are ordered so the line/product join reuses the partitioning of the
    two latest-version aggregates (both keyed by line id) and only the
    result is shuffled again, by order id, for the header join.
    """
    day = as_date(bizdate)
    more = {t: [f.partition(".")[2] for f in fields if f.startswith(f"{t}.")] for t in FIELD_TABLES}

    def live(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        df = df.select(*dict.fromkeys(columns))
        return (state_at_end_of(df, day) if first is None else states_over(df, as_date(first), day)).where(is_live())

    line = live(items, ["id", "order_id", "purchaser_id", "supplier_id", "product_id", "count", "tax_included_price", "is_deleted", "modify_time",
                        *more["po_order_item"]])
    order = live(orders, ["id", "purchaser_id", "status", "create_time", "is_deleted", "modify_time", "creator", *more["po_order"]])
    product = latest_per_key(
        details.select("order_item_id", "modify_time", "id", "name", "materiel_category_name"),
        ["order_item_id"],
        ["modify_time", "id"],
    )
    l, p, o = line.alias("l"), product.alias("p"), order.alias("o")
    same = F.col("l.order_id") == F.col("o.id")
    pt = F.lit(day)
    if first is not None:
        same &= (F.col("l.from_day") <= F.col("o.to_day")) & (F.col("o.from_day") <= F.col("l.to_day"))
        pt = F.explode(F.sequence(F.greatest("l.from_day", "o.from_day"), F.least("l.to_day", "o.to_day")))
    joined = l.join(p, F.col("l.id") == F.col("p.order_item_id"), "left").join(o, same, "inner")
    quantity = whole_quantity(F.col("l.count"))
    status = norm_code(F.col("o.status"))
    cols = [
        pt.alias("_pt"),
        tenant_text(F.col("l.purchaser_id"), F.col("o.purchaser_id")).alias("pur_id"),
        F.col("l.id").alias("order_item_id"),
        F.col("l.order_id").alias("order_id"),
        F.col("l.supplier_id").alias("supplier_id"),
        F.col("l.product_id").alias("product_id"),
        F.col("p.name").alias("product_name"),
        F.lower(F.trim(F.col("p.materiel_category_name"))).alias("category_name"),
        status.alias("order_status"),
        decode(status, ORDER_STATUS_LABELS, UNKNOWN_LABEL).alias("order_status_desc"),
        quantity.alias("quantity"),
        F.col("l.tax_included_price").cast(WAREHOUSE_DECIMAL).alias("price"),
        line_amount(F.col("l.tax_included_price"), quantity).alias("item_total_amount"),
        F.col("o.create_time").alias("order_time"),
    ]
    if users is not None:
        u = users.select(F.col("id").alias("user_id"), F.col("name").alias("creator_name")).alias("u")
        joined = joined.join(u, F.col("o.creator") == F.col("u.user_id"), "left")
        cols.append(F.col("u.creator_name"))
    added = [F.col(f"{FIELD_TABLES[t]}.{c}").alias(field_column(f"{t}.{c}")) for t, names in more.items() for c in names]
    wide = joined.select(*cols, *added)
    return type_normalize(wide, keep=wide.columns[: len(cols)]) if added else wide


def ship_item_wide(ship_items: DataFrame, ship_headers: DataFrame, bizdate) -> DataFrame:
    """Shipment-line wide table for one business date."""
    day = as_date(bizdate)
    line = state_at_end_of(
        ship_items.select(
            "id", "shipments_id", "order_id", "order_item_id", "purchaser_id", "supplier_id",
            "send_count", "tax_rate", "is_deleted", "modify_time",
        ),
        day,
    ).where(is_live())
    header = state_at_end_of(
        ship_headers.select(
            "id", "purchaser_id", "status", "receive_status", "send_time", "estimated_arrive_time",
            "arrive_time", "is_deleted", "modify_time",
        ),
        day,
    ).where(is_live())
    l, h = line.alias("l"), header.alias("h")
    joined = l.join(h, F.col("l.shipments_id") == F.col("h.id"), "inner")
    return joined.select(
        F.lit(day).alias("_pt"),
        tenant_text(F.col("l.purchaser_id"), F.col("h.purchaser_id")).alias("pur_id"),
        F.col("l.id").alias("shipment_item_id"),
        F.col("l.shipments_id").alias("shipments_id"),
        F.col("l.order_id").alias("order_id"),
        F.col("l.order_item_id").alias("order_item_id"),
        F.col("l.supplier_id").alias("supplier_id"),
        F.coalesce(F.col("l.send_count"), F.lit(0)).cast(WAREHOUSE_DECIMAL).alias("send_count"),
        tax_rate(F.col("l.tax_rate")).alias("tax_rate"),
        norm_code(F.col("h.status")).alias("ship_status"),
        decode(F.col("h.receive_status"), RECEIVE_STATUS_LABELS, UNKNOWN_LABEL).alias("receive_status_desc"),
        F.col("h.send_time").alias("send_time"),
        F.col("h.estimated_arrive_time").alias("estimated_arrive_time"),
        F.col("h.arrive_time").alias("arrive_time"),
    )


# ---- stored tables -------------------------------------------------------

def detail_path(warehouse: str, name: str) -> str:
    return f"{warehouse}/dwd/{name}"


def field_column(field: str) -> str:
    """Column of the wide table that holds an added field."""
    table, _, column = field.partition(".")
    return f"{'item' if table == 'po_order_item' else table}_{column}"


class PoWideColumns(NamedTuple):
    """Columns that the stored order-line wide table has besides its own; every later build fills them too."""

    creator: bool = False
    fields: tuple[str, ...] = ()

    @classmethod
    def stored(cls, spark: SparkSession, path: str) -> PoWideColumns:
        note = tables.table_note(spark, path)
        return cls("creator_name" in note.get("columns", {}), tuple(note.get("fields", ())))

    def inputs(self, raw: RawLayer) -> dict:
        names = [*PO_INPUTS, *(["sys_user"] if self.creator else [])]
        return raw.fingerprints(names) | ({"fields": list(self.fields)} if self.fields else {})

    def schema(self) -> StructType:
        schema = StructType(list(PO_ITEM_WIDE_SCHEMA.fields))
        if self.creator:
            schema = schema.add("creator_name", "string")
        # a field belongs to the line or the order, whose declared types are known
        for field in sorted(self.fields, key=lambda f: not f.startswith("po_order_item.")):
            table, _, column = field.partition(".")
            schema = schema.add(field_column(field), normal_type(schema_of(table)[column].dataType))
        return schema

    def comments(self) -> dict[str, str]:
        own = {k: v for k, v in PO_ITEM_WIDE_COMMENTS.items() if k != "creator_name" or self.creator}
        return own | {field_column(f): f"{f} as delivered" for f in self.fields}


def build_po_item_wide(raw: RawLayer, warehouse: str, bizdate, *, with_creator: bool = False, fields: Sequence[str] = ()) -> DataFrame:
    """Overwrite partition ``_pt = bizdate`` of the order-line wide table and read it back.

    The creator's name and further ``fields`` are added to the table first; older
    partitions read them as null.
    """
    day = as_date(bizdate)
    path = detail_path(warehouse, PO_ITEM_WIDE)
    has = PoWideColumns.stored(raw.spark, path)
    has = PoWideColumns(has.creator or with_creator, tuple(dict.fromkeys([*has.fields, *fields])))
    inputs, deliveries = has.inputs(raw), raw.deliveries(PO_INPUTS)
    with Scratch(raw.spark) as scratch:
        wide = _advanced(raw, path, day, has, deliveries, scratch)
        if wide is None:
            users = raw.table("sys_user") if has.creator else None
            wide = po_item_wide(*[raw.table(t) for t in PO_INPUTS], day, users, has.fields)
        tables.write_partition(
            wide, path, "_pt", day, sort_by=("pur_id", "order_item_id"), comment=PO_ITEM_WIDE_COMMENT, column_comments=has.comments(),
        )
    if fields:
        tables.add_to_note(raw.spark, path, fields=list(has.fields))
    tables.note_inputs(raw.spark, path, [day], inputs, deliveries=deliveries)
    return read_po_item_wide(raw.spark, warehouse, day)


def _advanced(raw: RawLayer, path: str, day: dt.date, has: PoWideColumns, deliveries: dict, scratch: Scratch) -> DataFrame | None:
    """The rows of ``day`` from the stored partition of an earlier date and what changed since.

    A line is computed anew if it, its order or its product changed after the earlier
    date or came with an extract loaded since; all other rows are taken over.  None if
    no earlier partition can serve: it must have the same columns, and the extracts that
    it was built from must still be loaded as they were.
    """
    if has.creator or not deliveries:  # users carry no change dates
        return None
    for value in sorted((v for v in tables.versions(raw.spark, path) if v < day.isoformat()), reverse=True):
        built = tables.built_from(raw.spark, path, value)
        before = built.get("deliveries")
        if before and built["inputs"].get("fields", []) == list(has.fields) and all(before[t].items() <= deliveries[t].items() for t in PO_INPUTS):
            break
    else:
        return None
    items, orders, details = (raw.table(t) for t in PO_INPUTS)
    new = {t: F.col("pt").isin([as_date(d) for d in deliveries[t].keys() - before[t].keys()]) for t in PO_INPUTS}
    since = (F.col("modify_time") >= next_day_start(as_date(value))) & (F.col("modify_time") < next_day_start(day))
    moved = orders.where(new["po_order"] | since).select(F.col("id").alias("order_id")).distinct()
    lines = items.where(new["po_order_item"] | since).select("id").union(items.join(moved, "order_id", "left_semi").select("id"))
    lines = scratch.cut(lines.union(details.where(new["po_item_detail"]).select("order_item_id")).where("id is not null").distinct())
    items = scratch.cut(items.join(lines, "id", "left_semi"))
    orders = orders.join(items.select(F.col("order_id").alias("id")).distinct(), "id", "left_semi")
    keys = lines.withColumnRenamed("id", "order_item_id")
    changed = po_item_wide(items, orders, details.join(keys, "order_item_id", "left_semi"), day, None, has.fields)
    same = tables.read_partition(raw.spark, path, has.schema(), "_pt", value).join(keys, "order_item_id", "left_anti")
    return same.withColumn("_pt", F.lit(day)).select(*changed.columns).unionByName(changed)


def current_po_item_wide(raw: RawLayer, warehouse: str, bizdate, fields: Sequence[str] = ()) -> DataFrame:
    """The stored order-line wide table of a date, built only if missing, without the fields, or older than its raw tables."""
    path = detail_path(warehouse, PO_ITEM_WIDE)
    has = PoWideColumns.stored(raw.spark, path)
    if set(fields) - set(has.fields) or tables.outdated(raw.spark, path, [as_date(bizdate)], has.inputs(raw)):
        return build_po_item_wide(raw, warehouse, bizdate, fields=fields)
    return read_po_item_wide(raw.spark, warehouse, bizdate)


def read_po_item_wide(spark: SparkSession, warehouse: str, bizdate) -> DataFrame:
    path = detail_path(warehouse, PO_ITEM_WIDE)
    return tables.read_partition(spark, path, PoWideColumns.stored(spark, path).schema(), "_pt", as_date(bizdate))


def build_ship_item_wide(raw: RawLayer, warehouse: str, bizdate) -> DataFrame:
    """Overwrite partition ``_pt = bizdate`` of the shipment-line wide table and read it back.

    It reads only the shipment group's raw tables.
    """
    day = as_date(bizdate)
    inputs = raw.fingerprints(SHIP_INPUTS)
    wide = ship_item_wide(raw.table("ship_item"), raw.table("ship_header"), day)
    path = detail_path(warehouse, SHIP_ITEM_WIDE)
    tables.write_partition(
        wide, path, "_pt", day, sort_by=("pur_id", "shipment_item_id"),
        comment=SHIP_ITEM_WIDE_COMMENT, column_comments=SHIP_ITEM_WIDE_COMMENTS,
    )
    tables.note_inputs(raw.spark, path, [day], inputs)
    return tables.read_partition(raw.spark, path, SHIP_ITEM_WIDE_SCHEMA, "_pt", day)


def current_ship_item_wide(raw: RawLayer, warehouse: str, bizdate) -> DataFrame:
    """The stored shipment-line wide table of a date, built only if missing or if its raw tables changed since."""
    path, day = detail_path(warehouse, SHIP_ITEM_WIDE), as_date(bizdate)
    if tables.outdated(raw.spark, path, [day], raw.fingerprints(SHIP_INPUTS)):
        return build_ship_item_wide(raw, warehouse, day)
    return tables.read_partition(raw.spark, path, SHIP_ITEM_WIDE_SCHEMA, "_pt", day)


def po_columns(df: DataFrame) -> DataFrame:
    return df.select(*PO_ITEM_WIDE_SCHEMA.fieldNames())
