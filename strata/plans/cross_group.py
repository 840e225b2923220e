"""Reports across business groups: contract execution, three-way match and order lifecycle.

Groups meet here only, and only through their detail tables.  Every side is reduced to
one row per key before it is joined, so no join repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import DEFAULT_BIZDATE, as_date
from strata.functions.cleaning import next_day_start, safe_divide
from strata.plans import detail
from strata.plans.group_details import CONTRACT_WIDE, RECEIPTS, SETTLEMENT_WIDE, load_users
from strata.plans.warehouse import _setup, _store_report

ORDER = ["pur_id", "order_id"]
STAGES = ("ordered", "shipped", "received", "invoiced", "paid")


def valid_invoices(settlement: DataFrame) -> DataFrame:
    return settlement.where("invoice_status <> 'VOID'")


def zero(column: str, kind: str):
    return F.coalesce(column, F.lit(0)).cast(kind).alias(column)


def contract_execution(contracts: DataFrame, settlement: DataFrame) -> DataFrame:
    """How much of each contract has been planned, invoiced and paid."""
    key = ["pur_id", "contract_id"]
    planned = contracts.groupBy("_pt", *key).agg(
        F.max("contract_code").alias("contract_code"), F.max("supplier_id").alias("supplier_id"),
        F.max("contract_amount").alias("contract_amount"), F.sum("item_total_amount").alias("planned_amount"),
    )
    invoiced = valid_invoices(settlement).groupBy(*key).agg(
        F.count("*").alias("invoice_count"), F.sum("invoice_amount").alias("invoiced_amount"), F.sum("paid_amount").alias("paid_amount")
    )
    money = "decimal(38,10)"
    found = planned.join(invoiced, key, "left").select(
        "_pt", *key, "contract_code", "supplier_id", "contract_amount", "planned_amount",
        zero("invoice_count", "bigint"), zero("invoiced_amount", money), zero("paid_amount", money),
    )
    return found.select(
        "*", (F.col("contract_amount") - F.col("invoiced_amount")).cast(money).alias("remaining_amount"),
        safe_divide("invoiced_amount", "contract_amount").alias("executed_fraction"),
    )


def three_way_match(lines: DataFrame, receipts: DataFrame, settlement: DataFrame) -> DataFrame:
    """Ordered, received and invoiced amount of each order, and whether its invoices may be paid."""
    received = receipts.groupBy("pur_id", "order_item_id").agg(F.sum("received_count").cast("decimal(19,4)").alias("received"))
    # types that hold every digit of the product, so it is rounded once
    value = F.round(F.coalesce(F.col("price").cast("decimal(18,4)"), F.lit(0)) * F.coalesce("received", F.lit(0).cast("decimal(19,4)")), 2)
    orders = lines.join(received, ["pur_id", "order_item_id"], "left").groupBy("_pt", *ORDER).agg(
        F.sum("item_total_amount").alias("ordered_amount"), F.sum(value).cast("decimal(28,2)").alias("received_amount")
    )
    invoiced = valid_invoices(settlement).groupBy(*ORDER).agg(F.sum("invoice_amount").alias("invoiced_amount"))
    found = orders.join(invoiced, ORDER, "left").select("_pt", *ORDER, "ordered_amount", "received_amount", zero("invoiced_amount", "decimal(38,10)"))
    payable = (F.col("invoiced_amount") <= F.col("ordered_amount")) & (F.col("invoiced_amount") <= F.col("received_amount"))
    return found.withColumn("payable", payable)


def order_lifecycle(lines: DataFrame, shipments: DataFrame, receipts: DataFrame, settlement: DataFrame, bizdate) -> DataFrame:
    """When each order reached each stage, and how far it has come by the end of the date."""
    day = as_date(bizdate)

    def time_of(rows: DataFrame, column: str, pick, stage: str, *more: str) -> DataFrame:
        in_time = F.when(F.col(column) < next_day_start(day), F.col(column))
        return rows.groupBy(*more, *ORDER).agg(pick(in_time).alias(f"{stage}_time"))

    invoices = valid_invoices(settlement)
    found = time_of(lines, "order_time", F.min, "ordered", "_pt")
    for side in (
        time_of(shipments, "send_time", F.min, "shipped"), time_of(receipts, "receive_time", F.max, "received"),
        time_of(invoices, "invoice_time", F.max, "invoiced"), time_of(invoices, "last_pay_time", F.max, "paid"),
    ):
        found = found.join(side, ORDER, "left")
    last_first = [F.when(F.col(f"{s}_time").isNotNull(), F.struct(F.lit(s).alias("stage"), F.col(f"{s}_time").alias("at"))) for s in STAGES[::-1]]
    found = found.withColumn("last", F.coalesce(*last_first))
    return found.select(
        "_pt", *ORDER, *[f"{s}_time" for s in STAGES], F.coalesce("last.stage", F.lit(STAGES[0])).alias("stage"),
        F.datediff(F.lit(day), F.to_date("last.at")).alias("stage_days"),
    )


# ---- runnable jobs ---------------------------------------------------------------

def run_dwd_contract_wide_df(spark: SparkSession, source_dir: str, bizdate=DEFAULT_BIZDATE) -> DataFrame:
    return CONTRACT_WIDE.build(*_setup(spark, source_dir), bizdate)


def run_dwd_settlement_wide_df(spark: SparkSession, source_dir: str, bizdate=DEFAULT_BIZDATE) -> DataFrame:
    return SETTLEMENT_WIDE.build(*_setup(spark, source_dir), bizdate)


def run_dim_user_df(spark: SparkSession, source_dir: str, bizdate=DEFAULT_BIZDATE) -> DataFrame:
    """Load the platform users into the user dimension, replacing the date."""
    raw, wh = _setup(spark, source_dir)
    return load_users(raw.table("sys_user"), wh, bizdate)


def run_ads_contract_execution(spark: SparkSession, source_dir: str, bizdate=DEFAULT_BIZDATE) -> DataFrame:
    raw, wh = _setup(spark, source_dir)
    out = contract_execution(CONTRACT_WIDE.current(raw, wh, bizdate), SETTLEMENT_WIDE.current(raw, wh, bizdate))
    return _store_report(out, wh, "ads", "ads_contract_execution", as_date(bizdate), sort_by=("pur_id", "contract_id"))


def run_ads_order_three_way_match(spark: SparkSession, source_dir: str, bizdate=DEFAULT_BIZDATE) -> DataFrame:
    raw, wh = _setup(spark, source_dir)
    lines, receipts = detail.current_po_item_wide(raw, wh, bizdate), RECEIPTS.current(raw, wh, bizdate)
    out = three_way_match(lines, receipts, SETTLEMENT_WIDE.current(raw, wh, bizdate))
    return _store_report(out, wh, "ads", "ads_order_three_way_match", as_date(bizdate), sort_by=("pur_id", "order_id"))


def run_ads_order_lifecycle(spark: SparkSession, source_dir: str, bizdate=DEFAULT_BIZDATE) -> DataFrame:
    raw, wh = _setup(spark, source_dir)
    lines, shipments = detail.current_po_item_wide(raw, wh, bizdate), detail.current_ship_item_wide(raw, wh, bizdate)
    out = order_lifecycle(lines, shipments, RECEIPTS.current(raw, wh, bizdate), SETTLEMENT_WIDE.current(raw, wh, bizdate), bizdate)
    return _store_report(out, wh, "ads", "ads_order_lifecycle", as_date(bizdate), sort_by=("pur_id", "order_id"))
