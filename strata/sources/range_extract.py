"""Copy a source table in parallel slices split on a numeric key.

The key range [min, max] is cut into ``n`` contiguous half-open slices (the
last one closed) plus one slice for NULL keys, so every row is read exactly
once whatever ``n`` is.  Against a database the slices become the
``predicates`` of a JDBC read (one partition each); against files each slice
is a filtered scan that Parquet statistics prune.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.schemas import schema_of
from strata.sources.tables import read_table


def slice_bounds(lo: int, hi: int, n: int) -> list[tuple[int, int]]:
    """``n`` contiguous [start, end) ranges covering [lo, hi]; the last range ends at hi + 1."""
    if n < 1:
        raise ValueError("slice count must be at least 1")
    width = (hi - lo + 1 + n - 1) // n
    bounds = []
    for i in range(n):
        start = lo + i * width
        end = min(lo + (i + 1) * width, hi + 1)
        if start < end:
            bounds.append((start, end))
    return bounds


def slice_predicates(column: str, lo: int | None, hi: int | None, n: int) -> list[str]:
    """SQL predicates of the slices, NULL slice last."""
    preds = [] if lo is None else [f"{column} >= {a} AND {column} < {b}" for a, b in slice_bounds(lo, hi, n)]
    return preds + [f"{column} IS NULL"]


def sliced_read(df: DataFrame, column: str, n: int, columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``df`` (a lazily scanned table) as ``n`` key-range slices plus a NULL slice."""
    if columns is not None:
        df = df.select(*columns)
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    slices = [df.where(F.expr(p)) for p in slice_predicates(column, lo, hi, n)]
    out = slices[0]
    for s in slices[1:]:
        out = out.unionByName(s)
    return out


def jdbc_sliced_read(spark: SparkSession, url: str, table: str, column: str, n: int, lo: int | None, hi: int | None,
                     properties: dict | None = None) -> DataFrame:
    """The same slicing against a database: one JDBC partition per slice predicate."""
    return spark.read.jdbc(url, table, predicates=slice_predicates(column, lo, hi, n), properties=properties or {})


def run_source_range_extract(spark: SparkSession, source_dir: str, column: str = "id", slices: int = 1) -> DataFrame:
    """Copy the order-line extract in ``slices`` key-range slices, every row exactly once."""
    columns = schema_of("po_order_item").fieldNames()
    return sliced_read(read_table(spark, source_dir, "po_order_item"), column, slices, columns)
