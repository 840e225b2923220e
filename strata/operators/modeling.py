"""Generic modelling steps: wide tables along relations, name lookups,
source-tagged unions, top-N and key-value reports.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.latest import latest_per_key


class Relation(NamedTuple):
    """A declared relation; ``cardinality`` names both sides in their order, e.g. ``1:n``."""

    left: str
    left_column: str
    right: str
    right_column: str
    cardinality: str


class Joined(NamedTuple):
    """What a joined table adds to a wide table: its columns, as ``<prefix>_<column>``."""

    prefix: str
    columns: tuple[str, ...]


def steps_to_one(relations: Sequence[Relation]) -> list[tuple[str, str, str, str]]:
    """Relations turned into steps (table, column, target, target column) towards a side that is declared 1."""
    steps = []
    for r in relations:
        left, _, right = re.sub(r"\s+", "", r.cardinality or "").partition(":")
        if right == "1":
            steps.append((r.left, r.left_column, r.right, r.right_column))
        if left == "1":
            steps.append((r.right, r.right_column, r.left, r.left_column))
    return steps


def join_order(root: str, relations: Sequence[Relation], tables: Collection[str]) -> list[tuple[str, str, str, str]]:
    """The steps that reach each of ``tables`` from ``root`` by the fewest joins, nearest first."""
    steps, placed, order = steps_to_one(relations), [root], []
    for table in placed:  # grows while it is read
        for step in steps:
            if step[0] == table and step[2] in tables and step[2] not in placed:
                placed.append(step[2])
                order.append(step)
    return order


def wide_table(root: str, frames: Mapping[str, DataFrame], relations: Sequence[Relation], joined: Mapping[str, Joined],
               newest: Sequence[str] = ("modify_time", "id")) -> DataFrame:
    """Root rows with the columns of every table reachable without repeating them.

    Relations are followed from the root, whichever side declares them, only towards a
    side declared 1.  Where a target holds several rows of one key all the same, the one
    with the greatest ``newest`` columns joins, so the root keeps its number of rows.
    Root columns keep their names; rows without a match read null.
    """
    order = join_order(root, relations, joined)
    lost = set(joined) - {step[2] for step in order}
    if lost:
        raise ValueError(f"no relation leads from {root} to a single row of {sorted(lost)}")
    out, own = frames[root], frames[root].columns
    for table, column, target, target_column in order:
        prefix, columns = joined[target]
        onward = {step[1] for step in order if step[0] == target}  # keys of later joins
        wanted = list(dict.fromkeys([target_column, *newest, *columns, *onward]))
        rows = latest_per_key(frames[target].select(*wanted).where(F.col(target_column).isNotNull()), [target_column], [c for c in newest if c != target_column])
        named = [F.col(target_column).alias("__key"), *[F.col(c).alias(f"{prefix}_{c}") for c in columns]]
        named += [F.col(c).alias(f"__{target}.{c}") for c in onward]
        left = F.col(column) if table == root else F.col(f"`__{table}.{column}`")
        out = out.join(rows.select(*named), left == F.col("__key"), "left").drop("__key")
    return out.select(*own, *[f"{prefix}_{c}" for prefix, columns in joined.values() for c in columns])


def lookup_names(df: DataFrame, id_columns: Mapping[str, str], lookup: DataFrame, key: str = "id",
                 name: str = "name") -> DataFrame:
    """Resolve id columns to names: one aliased left join per column (e.g. creator -> creator_name)."""
    out = df
    for i, (id_col, out_col) in enumerate(id_columns.items()):
        dim = lookup.select(F.col(key).alias(f"__k{i}"), F.col(name).alias(out_col))
        out = out.join(dim, F.col(id_col) == F.col(f"__k{i}"), "left").drop(f"__k{i}")
    return out


def union_converge(frames: Mapping[str, DataFrame], source_col: str = "source") -> DataFrame:
    """Stack same-grain frames, tagging each row with its source; missing columns read NULL, repeats stay."""
    out = None
    for source, df in frames.items():
        tagged = df.select(F.lit(source).alias(source_col), *df.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def top_n(df: DataFrame, metric: str, n: int, per: Sequence[str] = (), tie: Sequence[str] = ()) -> DataFrame:
    """Top ``n`` rows by ``metric`` (descending), overall or per group; ``tie`` columns break ties.

    Spark limits each window group before the shuffle, so only ``n`` rows per
    group and input partition travel.
    """
    order = [F.col(metric).desc()] + [F.col(t).asc_nulls_last() for t in tie]
    w = Window.partitionBy(*per).orderBy(*order) if per else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def kv_report(df: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Flatten a wide report into (keys..., metric, value) rows, values as text."""
    values = df.select(*keys, *[F.col(m).cast("string").alias(m) for m in metrics])
    return values.unpivot(list(keys), list(metrics), "metric", "value")
