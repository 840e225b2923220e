"""Service layer (DWS/ADS): detail and summary reports over the wide tables.

Reports read the detail layer only.  Each is a pure function from the wide
table to the report rows; the ``build_*`` helpers store one dated partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.config import as_date
from strata.functions.cleaning import WAREHOUSE_DECIMAL, safe_divide

DEFAULT_THRESHOLD = 1000
# Default category filter of the sales detail report (mobile phones, home appliances).
DEFAULT_CATEGORIES = ("手机", "家电")

SALES_DETAIL_COLUMNS = (
    "_pt", "pur_id", "order_item_id", "order_id", "product_name", "category_name",
    "order_status_desc", "quantity", "price", "item_total_amount", "order_time",
)
# Display names of the detail report, kept as column comments.
SALES_DETAIL_LABELS = {
    "_pt": "业务日期",
    "pur_id": "租户",
    "order_item_id": "订单行ID",
    "order_id": "订单ID",
    "product_name": "商品名称",
    "category_name": "商品类目",
    "order_status_desc": "订单状态",
    "quantity": "数量",
    "price": "单价",
    "item_total_amount": "金额",
    "order_time": "下单时间",
    "creator_name": "下单人",
}


def category_sales(wide: DataFrame, threshold=None) -> DataFrame:
    """Sales amount, distinct orders and latest order time per tenant and category.

    NULL tenant or category form their own groups.  With ``threshold`` only
    groups whose total is strictly above it are kept.  The distinct order
    count is planned by Spark as a two-level aggregate keyed by
    (tenant, category, order), so a hot tenant is spread over many tasks.
    """
    out = wide.groupBy("_pt", "pur_id", "category_name").agg(
        F.sum("item_total_amount").alias("total_sales_amount"),
        F.count_distinct("order_id").alias("total_orders"),
        F.max("order_time").alias("latest_order_time"),
    )
    if threshold is not None:
        out = out.where(F.col("total_sales_amount") > F.lit(threshold))
    return out


def sales_detail(wide: DataFrame, categories: Sequence[str] = DEFAULT_CATEGORIES, extra: Sequence[str] = ()) -> DataFrame:
    """Chosen columns of the wide table for a list of categories (trimmed, lower-cased)."""
    wanted = sorted({c.strip().lower() for c in categories})
    cond = F.lower(F.trim(F.col("category_name"))).isin(wanted)
    return wide.where(cond).select(*SALES_DETAIL_COLUMNS, *extra)


def sales_kv(sales: DataFrame) -> DataFrame:
    """Key-value form of the tenant and category summary: one row per group and metric."""
    values = sales.select(
        "_pt", "pur_id", "category_name",
        F.col("total_sales_amount").cast("decimal(38,2)").cast("string").alias("total_sales_amount"),
        F.col("total_orders").cast("string").alias("total_orders"),
        F.substring(F.col("latest_order_time").cast("string"), 1, 19).alias("latest_order_time"),
    )
    return values.unpivot(
        ["_pt", "pur_id", "category_name"],
        ["total_sales_amount", "total_orders", "latest_order_time"],
        "metric",
        "value",
    )


def tenant_month_metrics(wide: DataFrame) -> DataFrame:
    """Per tenant and order month: lines, orders, amount, quantity and average unit price."""
    out = wide.groupBy("_pt", "pur_id", F.trunc("order_time", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("item_total_amount").alias("total_amount"),
        F.sum("quantity").alias("total_quantity"),
    )
    return out.withColumn("avg_unit_price", safe_divide("total_amount", "total_quantity"))


def top_categories(sales: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` categories by amount per tenant; ties by category name, NULL last.

    The window runs over the aggregated report (one row per tenant and
    category), so each window group is small whatever the tenant's size, and
    Spark applies the rank limit before the shuffle.
    """
    w = Window.partitionBy("pur_id").orderBy(
        F.col("total_sales_amount").desc(), F.col("category_name").asc_nulls_last()
    )
    ranked = sales.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(
        "_pt", "pur_id", F.col("rank").cast("int").alias("rank"), "category_name", "total_sales_amount"
    )


def order_fulfilment(po_wide: DataFrame, ship_wide: DataFrame) -> DataFrame:
    """Ordered against shipped quantity per live order line.

    Shipment lines are summed per (tenant, order line) before the join, so the
    join is one-to-one and never repeats order quantities.  NULL keys match
    nothing.
    """
    shipped = ship_wide.groupBy("pur_id", "order_item_id").agg(
        F.sum("send_count").alias("shipped"), F.count(F.lit(1)).alias("lines")
    )
    l, s = po_wide.alias("l"), shipped.alias("s")
    joined = l.join(
        s,
        (F.col("l.pur_id") == F.col("s.pur_id")) & (F.col("l.order_item_id") == F.col("s.order_item_id")),
        "left",
    )
    shipped_q = F.coalesce(F.col("s.shipped"), F.lit(0)).cast(WAREHOUSE_DECIMAL)
    return joined.select(
        F.col("l._pt").alias("_pt"),
        F.col("l.pur_id").alias("pur_id"),
        F.col("l.order_item_id").alias("order_item_id"),
        F.col("l.order_id").alias("order_id"),
        F.col("l.quantity").alias("ordered_quantity"),
        shipped_q.alias("shipped_quantity"),
        F.coalesce(F.col("s.lines"), F.lit(0)).cast("bigint").alias("shipment_lines"),
        (F.col("l.quantity") - shipped_q).cast(WAREHOUSE_DECIMAL).alias("open_quantity"),
        F.col("l.supplier_id").alias("supplier_id"),
    )


def supplier_fulfilment(fulfilment: DataFrame) -> DataFrame:
    """Per supplier: open, fully shipped and over-shipped lines and quantity shipped."""
    open_q = F.col("open_quantity")
    return fulfilment.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(open_q > 0).alias("open_lines"),
        F.count_if(open_q <= 0).alias("fully_shipped_lines"),
        F.count_if(open_q < 0).alias("over_shipped_lines"),
        F.sum("shipped_quantity").cast("decimal(38,10)").alias("shipped_quantity"),
    )


def approx_suppliers_per_category(wide: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct suppliers per category from mergeable HLL sketches.

    Sketches are built per partition and merged, so no category is ever
    collected whole.  Small counts stay exact: the sketch keeps distinct
    hashes individually until it is large.
    """
    sketches = wide.groupBy("category_name").agg(F.hll_sketch_agg("supplier_id", lg_k).alias("sketch"))
    return sketches.select(
        "category_name", F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("suppliers")
    )


def approx_amount_quantiles(wide: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per tenant."""
    q = F.percentile_approx("item_total_amount", [0.5, 0.9, 0.99], accuracy)
    out = wide.groupBy("pur_id").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
    return out.select(
        "pur_id", "lines",
        F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("q")[2].cast("decimal(18,2)").alias("p99"),
    )


def report_day(df: DataFrame, bizdate) -> DataFrame:
    return df.where(F.col("_pt") == F.lit(as_date(bizdate)))


def supplier_on_time_rate(ship_wide: DataFrame) -> DataFrame:
    """On-time delivery per supplier and arrival month from the shipment-line wide table.

    A shipment counts once (its lines share the header's times); it is on
    time when it arrived no later than estimated (no estimate: not on time).
    """
    shipments = ship_wide.where(F.col("arrive_time").isNotNull()).select(
        "_pt", "supplier_id", "shipments_id", "arrive_time", "estimated_arrive_time"
    ).dropDuplicates(["supplier_id", "shipments_id"])
    on_time = F.coalesce(F.col("arrive_time") <= F.col("estimated_arrive_time"), F.lit(False))
    out = shipments.groupBy("_pt", "supplier_id", F.trunc("arrive_time", "month").alias("arrive_month")).agg(
        F.count(F.lit(1)).alias("arrived"), F.count_if(on_time).alias("on_time")
    )
    return out.withColumn("on_time_rate", safe_divide("on_time", "arrived"))


def tenant_status_mix(snapshot: DataFrame) -> DataFrame:
    """Live orders and their amount per tenant and status code, from one snapshot date."""
    return snapshot.groupBy("_pt", "pur_id", "status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").cast("decimal(38,10)").alias("amount"),
    )
