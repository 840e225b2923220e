"""Small DataFrame-to-DataFrame steps of the cleaning layer."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

SNAKE = re.compile(r"^[a-z_][a-z0-9_]*$")


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Explicit select-and-rename of real columns into snake_case names (no ``*``)."""
    bad = [t for t in mapping.values() if not SNAKE.match(t)]
    if bad:
        raise ValueError(f"output names must be snake_case: {bad}")
    missing = [s for s in mapping if s not in df.columns]
    if missing:
        raise ValueError(f"unknown source columns: {missing}")
    return df.select(*[F.col(s).alias(t) for s, t in mapping.items()])


def null_defaults(df: DataFrame, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Replace NULLs: given defaults first, else '' for strings and 0 for numbers; timestamps and others stay NULL."""
    defaults = dict(defaults or {})
    cols = []
    for f in df.schema.fields:
        if f.name in defaults:
            cols.append(F.coalesce(F.col(f.name), F.lit(defaults[f.name]).cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(F.coalesce(F.col(f.name), F.lit("")).alias(f.name))
        elif isinstance(f.dataType, NumericType):
            cols.append(F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def audit_columns(df: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Guarantee ``create_time`` and ``modify_time``: keep source values, fill gaps with the load time."""
    out = df
    for name in ("create_time", "modify_time"):
        t = df.schema[name].dataType if name in df.columns else TimestampNTZType()
        stamp = F.lit(load_time).cast("timestamp_ntz" if not isinstance(t, TimestampType) else "timestamp")
        out = out.withColumn(name, F.coalesce(F.col(name), stamp) if name in df.columns else stamp)
    return out


def stamp_partition_tenant(df: DataFrame, bizdate, tenant_cols: Sequence[str] = ("purchaser_id", "tenant_id")) -> DataFrame:
    """Put ``_pt`` (the business date) first and the text tenant key ``pur_id`` second."""
    present = [c for c in tenant_cols if c in df.columns]
    if not present:
        raise ValueError(f"no tenant column among {list(tenant_cols)}")
    pur = F.coalesce(*[F.col(c) for c in present]).cast("string")
    rest = [c for c in df.columns if c not in ("_pt", "pur_id")]
    return df.select(F.lit(bizdate).cast("date").alias("_pt"), pur.alias("pur_id"), *rest)
