"""Skew-safe joins and aggregates.

Salts are hashes of row content, never random numbers, so a retried task
produces exactly the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension tables at most this many rows are broadcast instead of shuffled.
BROADCAST_ROW_LIMIT = 2_000_000


def hot_keys(df: DataFrame, key: str, share: float) -> list:
    """Keys holding at least ``share`` of the non-null rows.

    At most ``1 / share`` keys can qualify, so the collected list has a
    proven bound.
    """
    if share <= 0:
        raise ValueError("share must be positive")
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = df.where(F.col(key).isNotNull()).agg(F.count(F.lit(1))).scalar()
    limit = int(1 / share) + 1
    return [r[0] for r in counts.where(F.col("n") >= total * F.lit(share)).orderBy(F.col("n").desc()).limit(limit).collect()]


def row_salt(cols: Sequence[str], salts: int) -> Column:
    """Deterministic salt in ``[0, salts)`` from a row's own columns."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salts)).cast("int")


def skew_safe_left_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    *,
    salt_cols: Sequence[str],
    salts: int = 16,
    hot_share: float = 0.01,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left join ``fact`` to ``dim`` on one key, balanced under hot and NULL keys.

    The result has exactly the rows of the plain left join.

    * A dimension whose row count is within ``broadcast_limit`` is broadcast:
      no shuffle of the fact side at all.
    * Otherwise rows with a NULL key skip the join (they cannot match), rows
      of hot keys are spread over ``salts`` buckets by a hash of
      ``salt_cols`` and the matching dimension rows are copied to every
      bucket; other keys join normally on bucket 0.
    """
    dim_cols = [c for c in dim.columns if c != dim_key]
    if dim.count() <= broadcast_limit:
        d = dim.withColumnRenamed(dim_key, "__dk")
        joined = fact.join(F.broadcast(d), fact[fact_key] == F.col("__dk"), "left")
        return joined.drop("__dk")

    hot = hot_keys(fact, fact_key, hot_share)
    is_hot = F.col(fact_key).isin(hot) if hot else F.lit(False)
    nulls = fact.where(F.col(fact_key).isNull())
    for c in dim_cols:
        nulls = nulls.withColumn(c, F.lit(None).cast(dim.schema[c].dataType))
    keyed = fact.where(F.col(fact_key).isNotNull()).withColumn(
        "__salt", F.when(is_hot, row_salt(salt_cols, salts)).otherwise(F.lit(0))
    )
    dim_hot = F.col(dim_key).isin(hot) if hot else F.lit(False)
    spread = dim.withColumn(
        "__salt", F.explode(F.when(dim_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0))))
    ).withColumnRenamed(dim_key, "__dk")
    joined = keyed.join(
        spread, (keyed[fact_key] == spread["__dk"]) & (keyed["__salt"] == spread["__salt"]), "left"
    ).drop("__dk", "__salt")
    return joined.unionByName(nulls.select(*joined.columns))


def salted_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    salt_on: str,
    first: Sequence[Column],
    second: Sequence[Column],
    salts: int = 32,
) -> DataFrame:
    """Two-stage aggregate: by ``keys`` plus a salt, then by ``keys``.

    The salt is a hash of ``salt_on``, so every value of that column lands in
    exactly one salt bucket and distinct counts of it add up across
    buckets.  ``first`` are the per-bucket aggregates and ``second`` combine
    them; a hot key is thus spread over ``salts`` tasks in the first stage.
    NULL keys stay one group.
    """
    salted = df.withColumn("__salt", row_salt([salt_on], salts))
    partial = salted.groupBy(*keys, "__salt").agg(*first)
    return partial.groupBy(*keys).agg(*second)
