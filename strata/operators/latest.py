"""Latest version per key of a change log.

Implemented as a grouped ``max`` over a struct whose leading fields are the
ordering columns.  This is an ordinary aggregate, so Spark combines it on the
map side before the shuffle: a key with millions of versions (a hot key)
reaches the reducer as one row per input partition, never as a whole group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.cleaning import next_day_start


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("modify_time",),
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    Ties on ``order`` are broken by the remaining columns, so the choice is
    deterministic; for change logs whose (key, modify_time) copies are
    identical the tie-break never matters.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    lead = [F.col(c).alias(f"__o{i}") for i, c in enumerate(order)]
    packed = F.max(F.struct(*lead, *[F.col(c) for c in rest])).alias("__s")
    out = df.groupBy(*keys).agg(packed)
    picked = [F.col(f"__s.__o{i}").alias(c) for i, c in enumerate(order)] + [F.col(f"__s.{c}").alias(c) for c in rest]
    return out.select(*[F.col(k) for k in keys], *picked).select(*df.columns)


def state_at_end_of(
    df: DataFrame,
    day: dt.date,
    keys: Sequence[str] = ("id",),
    order: Sequence[str] = ("modify_time",),
    time_col: str = "modify_time",
) -> DataFrame:
    """Each record as it stood at the end of ``day``, whatever extract carried it.

    Rows changed after the day are ignored; late-extracted rows count.
    """
    return latest_per_key(df.where(F.col(time_col) < next_day_start(day)), keys, order)


def states_over(df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each record's states at the ends of the days ``first`` to ``last``, in one pass.

    A row with ``from_day`` and ``to_day`` is the state for all days between them.  A
    record is first cut to its last version per day, so the window over its versions
    sees one row for each day on which it changed.
    """
    changed = df.where(F.col("modify_time") < next_day_start(last)).withColumn("change_day", F.to_date("modify_time"))
    daily = latest_per_key(changed, ["id", "change_day"], ["modify_time"])
    following = F.lead("change_day").over(Window.partitionBy("id").orderBy("change_day"))
    spans = daily.withColumn("to_day", F.least(F.coalesce(F.date_sub(following, 1), F.lit(last)), F.lit(last)))
    spans = spans.withColumn("from_day", F.greatest("change_day", F.lit(first))).drop("change_day")
    return spans.where("from_day <= to_day")
