"""Cleaning and decoding expressions used by the detail and report layers.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

WAREHOUSE_DECIMAL = "decimal(30,10)"
AMOUNT_DECIMAL = "decimal(18,2)"

# Order and order-line status codes with their display labels.
ORDER_STATUS_LABELS = {
    "DRAFT": "草稿",
    "NEW": "新建",
    "CONFIRMED": "已确认",
    "PROCESSED": "已处理",
    "DONE": "已完成",
    "CANCEL": "已取消",
    "REJECTED": "已拒绝",
}
# Shipment receive status codes with their display labels.
RECEIVE_STATUS_LABELS = {0: "待收货", 1: "已收货", 2: "已拒收"}
# Label of any code outside the documented lists.
UNKNOWN_LABEL = "未知"
# Documented status code lists per source table.
ORDER_STATUS_CODES = ("DRAFT", "NEW", "CONFIRMED", "PROCESSED", "DONE", "CANCEL", "REJECTED")
SHIPMENT_STATUS_CODES = ("NEW", "REJECT")
# Tax rate text that means "tax exempt".
TAX_EXEMPT = "免税"


def c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def norm_code(col) -> Column:
    """Trim blanks and upper-case a code; NULL stays NULL."""
    return F.upper(F.trim(c(col)))


def is_live(flag="is_deleted") -> Column:
    """True when the soft-delete flag is 0; a NULL flag counts as deleted."""
    return F.coalesce(c(flag) == 0, F.lit(False))


def tenant_text(*cols) -> Column:
    """Tenant key as decimal text, taken from the first non-null column."""
    return F.coalesce(*[c(x) for x in cols]).cast("string")


def decode(col, labels: dict, default: str) -> Column:
    """CASE code WHEN ... THEN label ... ELSE default END."""
    expr = None
    for code, label in labels.items():
        cond = c(col) == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def line_amount(price, quantity) -> Column:
    """price x quantity rounded half away from zero to cents; NULL inputs give 0."""
    p, q = c(price), c(quantity)
    exact = F.round(p * q, 2)
    return F.when(p.isNull() | q.isNull(), F.lit(0)).otherwise(exact).cast(AMOUNT_DECIMAL)


def whole_quantity(col) -> Column:
    """Quantity truncated toward zero to a whole number."""
    return c(col).cast("bigint")


def safe_divide(a, b) -> Column:
    """a / b as a double, NULL when b is zero or NULL."""
    return F.try_divide(c(a).cast("double"), c(b).cast("double"))


def tax_rate(col) -> Column:
    """Read free-text tax rates ('13%', '0.13', ' 13 % ', '13', '免税') as a fraction.

    Blanks and one trailing '%' are removed and the rest read as a decimal x;
    the rate is x / 100 when '%' was present or x > 1, else x.  Tax exempt
    gives 0 and anything unreadable gives NULL.
    """
    text = F.regexp_replace(F.trim(c(col)), r"\s+", "")
    has_pct = text.endswith("%")
    body = F.when(has_pct, F.regexp_replace(text, "%$", "")).otherwise(text)
    x = body.try_cast(WAREHOUSE_DECIMAL)
    rate = F.when(has_pct | (x > 1), x / 100).otherwise(x)
    exempt = F.lit(0).cast(WAREHOUSE_DECIMAL)
    return F.when(text == F.lit(TAX_EXEMPT), exempt).otherwise(rate.cast(WAREHOUSE_DECIMAL))


def day_start(day) -> Column:
    """Midnight of ``day`` as a timestamp without time zone."""
    return F.lit(day).cast("timestamp_ntz")


def next_day_start(day: dt.date) -> Column:
    return day_start(day + dt.timedelta(days=1))
