"""Detail tables of the contract, settlement and receipt data, and the user dimension.

Each detail table reads only the raw tables of its own business group.  It holds the
live records as they stood at the end of the business date, is rebuilt only when those
raw tables changed, and is recorded in the stored catalog with its upstreams.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.config import as_date
from strata.functions.cleaning import (
    UNKNOWN_LABEL, WAREHOUSE_DECIMAL, decode, is_live, line_amount, norm_code, tenant_text, whole_quantity,
)
from strata.operators.latest import state_at_end_of
from strata.operators.transforms import audit_columns, null_defaults, project_columns
from strata.plans.catalog import built_table_entry
from strata.plans.detail import detail_path
from strata.plans.living_catalog import CatalogStore
from strata.plans.ods import type_normalize
from strata.plans.raw import RawLayer
from strata.sources.schemas import GROUP_OF, flat_schema
from strata.storage import tables

# Invoice type codes with their display labels.
INVOICE_TYPE_LABELS = {0: "普通发票", 1: "增值发票"}


class DetailTable(NamedTuple):
    name: str
    comment: str
    group: str  # "<label>-<id>" of the business group
    inputs: tuple[str, ...]  # raw tables, the base first
    schema: StructType
    comments: dict[str, str]
    sort_by: tuple[str, ...]
    rows: Callable[..., DataFrame]  # (input frames..., day) -> rows

    def build(self, raw: RawLayer, warehouse: str, bizdate) -> DataFrame:
        """Overwrite partition ``_pt = bizdate`` only, and read it back."""
        day, path = as_date(bizdate), detail_path(warehouse, self.name)
        if {GROUP_OF[t] for t in self.inputs} != {self.group.rsplit("-", 1)[-1]}:
            raise ValueError(f"{self.name} may read only raw tables of its own business group")
        inputs = raw.fingerprints(self.inputs)
        if not tables.table_note(raw.spark, path):
            base, *joins = (f"ods_{t}" for t in self.inputs)
            entry = built_table_entry(raw.spark, self.name, "DWD", self.schema, self.comments, base, joins, self.group, self.comment)
            CatalogStore(raw.spark, warehouse).record(entry)
        rows = self.rows(*[raw.table(t) for t in self.inputs], day)
        rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        tables.write_partition(rows, path, "_pt", day, sort_by=self.sort_by, comment=self.comment, column_comments=self.comments)
        tables.note_inputs(raw.spark, path, [day], inputs)
        return self.read(raw, warehouse, day)

    def read(self, raw: RawLayer, warehouse: str, bizdate) -> DataFrame:
        return tables.read_partition(raw.spark, detail_path(warehouse, self.name), self.schema, "_pt", as_date(bizdate))

    def current(self, raw: RawLayer, warehouse: str, bizdate) -> DataFrame:
        """The stored partition, built only if it is missing or its raw tables changed since."""
        day, path = as_date(bizdate), detail_path(warehouse, self.name)
        if tables.outdated(raw.spark, path, [day], raw.fingerprints(self.inputs)):
            return self.build(raw, warehouse, day)
        return self.read(raw, warehouse, day)


def amount(column) -> Column:
    return F.coalesce(column, F.lit(0)).cast(WAREHOUSE_DECIMAL)


def text(column) -> Column:
    return F.coalesce(column, F.lit(""))


def contract_rows(contracts: DataFrame, day: dt.date) -> DataFrame:
    """One row for each line of each live contract; the place of a line counts null entries too."""
    live = state_at_end_of(contracts, day).where(is_live())
    lines = live.select("*", F.posexplode("items").alias("position", "line")).where("line is not null")
    quantity = F.coalesce(whole_quantity("line.count"), F.lit(0))
    price = F.coalesce("line.tax_included_price", F.lit(0))
    return lines.select(
        F.lit(day).alias("_pt"), tenant_text("purchaser_id").alias("pur_id"), F.col("id").alias("contract_id"),
        (F.col("position") + 1).alias("line_number"), F.col("line.id").alias("contract_item_id"), "supplier_id",
        text("code").alias("contract_code"), text("name").alias("contract_name"), text(norm_code("status")).alias("contract_status"),
        amount("amount").alias("contract_amount"), "start_time", "end_time", F.col("line.product_id").alias("product_id"),
        text("line.name").alias("product_name"), quantity.alias("quantity"), price.alias("price"),
        line_amount(price, quantity).alias("item_total_amount"), "create_time", "modify_time",
    )


def settlement_rows(invoices: DataFrame, payments: DataFrame, day: dt.date) -> DataFrame:
    """One row for each live invoice, with the live payments that reached it."""
    invoice = state_at_end_of(invoices, day).where(is_live())
    paid = state_at_end_of(payments, day).where(is_live() & (norm_code("status") == "PAID"))
    paid = paid.where("invoice_id is not null").groupBy(F.col("invoice_id").alias("paid_id")).agg(
        F.count("*").alias("payment_count"), F.sum(amount("amount")).alias("paid_amount"), F.max("pay_time").alias("last_pay_time")
    )
    return invoice.join(paid, F.col("id") == F.col("paid_id"), "left").select(
        F.lit(day).alias("_pt"), tenant_text("purchaser_id").alias("pur_id"), F.col("id").alias("invoice_id"), "order_id", "contract_id",
        "supplier_id", text("code").alias("invoice_code"), text(norm_code("status")).alias("invoice_status"),
        decode("invoice_type", INVOICE_TYPE_LABELS, UNKNOWN_LABEL).alias("invoice_type_desc"), amount("amount").alias("invoice_amount"),
        amount("tax_amount").alias("tax_amount"), "invoice_time", F.coalesce("payment_count", F.lit(0)).alias("payment_count"),
        amount("paid_amount").alias("paid_amount"), "last_pay_time", "create_time", "modify_time",
    )


def receipt_rows(receipts: DataFrame, day: dt.date) -> DataFrame:
    """One row for each live receipt of goods."""
    return state_at_end_of(receipts, day).where(is_live()).select(
        F.lit(day).alias("_pt"), tenant_text("purchaser_id").alias("pur_id"), F.col("id").alias("receipt_id"), "shipments_id", "order_id",
        "order_item_id", F.coalesce("received_count", F.lit(0)).alias("received_count"), "receive_time",
    )


CONTRACT_WIDE = DetailTable(
    "dwd_contract_wide_df", "合同明细宽表: live contracts spread over their lines, one partition per business date", "合同业务单元-ct",
    ("ct_contract",),
    flat_schema(
        "_pt DATE, pur_id STRING, contract_id BIGINT, line_number INT, contract_item_id BIGINT, supplier_id BIGINT, contract_code STRING, "
        "contract_name STRING, contract_status STRING, contract_amount DECIMAL(30,10), start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, "
        "product_id BIGINT, product_name STRING, quantity BIGINT, price DECIMAL(30,10), item_total_amount DECIMAL(18,2), "
        "create_time TIMESTAMP_NTZ, modify_time TIMESTAMP_NTZ"
    ),
    {
        "_pt": "业务日期 business date", "pur_id": "租户 tenant", "contract_id": "合同ID contract id", "line_number": "行号 place of the line, from 1",
        "contract_item_id": "合同行ID contract line id", "supplier_id": "供应商ID supplier id", "contract_code": "合同编号 contract code",
        "contract_name": "合同名称 contract name", "contract_status": "合同状态 contract status code", "contract_amount": "合同金额 most that may be spent",
        "start_time": "开始时间 start", "end_time": "结束时间 end", "product_id": "商品ID product id", "product_name": "商品名称 product name",
        "quantity": "数量 whole quantity", "price": "含税单价 unit price including tax", "item_total_amount": "行金额 price x quantity",
        "create_time": "创建时间 created", "modify_time": "修改时间 last change",
    },
    ("pur_id", "contract_id", "line_number"), contract_rows,
)

SETTLEMENT_WIDE = DetailTable(
    "dwd_settlement_wide_df", "结算明细宽表: live invoices with their payments, one partition per business date", "结算业务单元-fin",
    ("fin_invoice", "fin_payment"),
    flat_schema(
        "_pt DATE, pur_id STRING, invoice_id BIGINT, order_id BIGINT, contract_id BIGINT, supplier_id BIGINT, invoice_code STRING, "
        "invoice_status STRING, invoice_type_desc STRING, invoice_amount DECIMAL(30,10), tax_amount DECIMAL(30,10), invoice_time TIMESTAMP_NTZ, "
        "payment_count BIGINT, paid_amount DECIMAL(30,10), last_pay_time TIMESTAMP_NTZ, create_time TIMESTAMP_NTZ, modify_time TIMESTAMP_NTZ"
    ),
    {
        "_pt": "业务日期 business date", "pur_id": "租户 tenant", "invoice_id": "发票ID invoice id", "order_id": "订单ID order id",
        "contract_id": "合同ID contract id", "supplier_id": "供应商ID supplier id", "invoice_code": "发票编号 invoice code",
        "invoice_status": "发票状态 invoice status code", "invoice_type_desc": "发票类型 invoice type", "invoice_amount": "发票金额 amount including tax",
        "tax_amount": "税额 tax", "invoice_time": "开票时间 invoice time", "payment_count": "付款次数 payments made", "paid_amount": "已付金额 amount paid",
        "last_pay_time": "最近付款时间 latest payment", "create_time": "创建时间 created", "modify_time": "修改时间 last change",
    },
    ("pur_id", "invoice_id"), settlement_rows,
)

RECEIPTS = DetailTable(
    "dwd_ship_receipt_df", "收货明细表: live receipts of goods, one partition per business date", "发货业务单元-ship", ("ship_receipt",),
    flat_schema(
        "_pt DATE, pur_id STRING, receipt_id BIGINT, shipments_id BIGINT, order_id BIGINT, order_item_id BIGINT, "
        "received_count DECIMAL(18,4), receive_time TIMESTAMP_NTZ"
    ),
    {
        "_pt": "业务日期 business date", "pur_id": "租户 tenant", "receipt_id": "收货ID receipt id", "shipments_id": "发货单ID shipment id",
        "order_id": "订单ID order id", "order_item_id": "订单行ID order line id", "received_count": "收货数量 quantity accepted",
        "receive_time": "收货时间 time of receipt",
    },
    ("pur_id", "order_item_id"), receipt_rows,
)

# ---- the user dimension ------------------------------------------------------------

USERS = "dim_user_df"
USER_COLUMNS = {
    "id": "user_id", "name": "user_name", "user_code": "user_code", "org_name": "org_name", "is_deleted": "is_deleted", "modify_time": "modify_time",
}


def load_users(users: DataFrame, warehouse: str, bizdate, column_map: Mapping[str, str] = USER_COLUMNS, append: bool = False,
               load_time: dt.datetime | None = None) -> DataFrame:
    """Load users into partition ``_pt = bizdate`` of the user dimension, and read the partition back.

    Only the columns of ``column_map`` (source to target) reach the table.  Null text
    becomes '', a null deletion flag counts as deleted, and missing audit times become
    the load time.  Loading a date again replaces it, or adds a copy with ``append``.
    """
    day = as_date(bizdate)
    load_time = load_time or dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    rows = type_normalize(project_columns(users, column_map))
    flag = column_map.get("is_deleted")
    rows = audit_columns(null_defaults(rows, {flag: 1} if flag else {}), load_time.replace(microsecond=0))
    rows = rows.select(F.lit(day).alias("_pt"), F.lit("").alias("pur_id"), "*")
    path = f"{warehouse}/dim/{USERS}"
    tables.write_partition(rows, path, "_pt", day, sort_by=tuple(rows.columns[2:3]), comment="用户维度表: platform users", add=append)
    return tables.read_partition(users.sparkSession, path, rows.schema, "_pt", day)
