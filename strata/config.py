"""Session-derived locations and defaults shared by all jobs."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import SparkSession

# Business date used by the registered jobs when none is given: the last day of
# the business month the extracts cover.
DEFAULT_BIZDATE = dt.date(2026, 11, 30)

WAREHOUSE_CONF = "spark.strata.warehouse.dir"


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of all warehouse tables.

    ``spark.strata.warehouse.dir`` wins; otherwise the session's own
    ``spark.sql.warehouse.dir`` (shared storage on a cluster) is used.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def warehouse_for(spark: SparkSession, source_dir: str) -> str:
    """Warehouse folder of one source system.

    Each source folder gets its own warehouse so that state tables (current
    state, stream progress, load logs) of different sources never mix.
    """
    src = os.path.abspath(source_dir.rstrip("/")) if "://" not in source_dir else source_dir.rstrip("/")
    tag = hashlib.sha1(src.encode("utf-8")).hexdigest()[:10]
    name = os.path.basename(src) or "source"
    return f"{warehouse_root(spark)}/strata/{name}-{tag}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Make sure reliable checkpoints have a shared folder and return it.

    The cluster names it in ``spark.checkpoint.dir``; only when that is unset
    is ``fallback`` (a folder inside the warehouse) used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = spark.conf.get("spark.checkpoint.dir", None) or fallback
    if not target:
        target = f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()
