"""Consecutive pairs within ordered groups, safe for hot groups.

A window partitioned by the group key sends a whole group to one task.
Here rows are range-partitioned on (group, order) instead, so a group with
millions of rows is spread over many tasks.  Each task pairs neighbouring
rows of its own range; the only pairs it cannot see are those crossing a
range boundary, and they are rebuilt from the first and last row of every
range (two rows per partition, a bound set by the partition count).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from strata.config import ensure_checkpoint_dir


def consecutive_pairs(df: DataFrame, key: str, order: str, value: str, partitions: int | None = None) -> DataFrame:
    """(key, from_value, to_value) for every pair of neighbouring rows of a group in ``order``.

    ``order`` must be unique within a group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.select(key, order, value).repartitionByRange(n, key, order).sortWithinPartitions(key, order)
    key_type, order_type, value_type = (df.schema[c].dataType for c in (key, order, value))
    schema = StructType([
        StructField("kind", StringType()), StructField("part", IntegerType()),
        StructField(key, key_type), StructField(order, order_type),
        StructField("from_value", value_type), StructField("to_value", value_type),
    ])

    def run(batches):
        part = TaskContext.get().partitionId()
        carry = None
        first_sent = False
        for pdf in batches:
            if len(pdf) == 0:
                continue
            if not first_sent:
                head = pdf.iloc[:1]
                yield pd.DataFrame({"kind": ["first"], "part": [part], key: head[key].to_numpy(),
                                    order: head[order].to_numpy(), "from_value": [None],
                                    "to_value": head[value].to_numpy()})
                first_sent = True
            block = pdf if carry is None else pd.concat([carry, pdf], ignore_index=True)
            keys = block[key].to_numpy()
            values = block[value].to_numpy(dtype=object)
            same = np.zeros(len(block), dtype=bool)
            same[1:] = keys[1:] == keys[:-1]
            if same.any():
                prev = np.empty(len(block), dtype=object)
                prev[1:] = values[:-1]
                yield pd.DataFrame({"kind": "pair", "part": part, key: keys[same],
                                    order: block[order].to_numpy()[same], "from_value": prev[same],
                                    "to_value": values[same]})
            carry = block.iloc[-1:].reset_index(drop=True)
        if carry is not None:
            yield pd.DataFrame({"kind": ["last"], "part": [part], key: carry[key].to_numpy(),
                                order: carry[order].to_numpy(), "from_value": carry[value].to_numpy(),
                                "to_value": [None]})

    # Range bounds come from sampling and may differ between jobs, so the tagged rows are
    # materialised once (a reliable checkpoint) and both the pairs and the edges read them.
    ensure_checkpoint_dir(spark)
    tagged = ordered.mapInPandas(run, schema).checkpoint(eager=True)
    edges = tagged.where(F.col("kind") != "pair").orderBy("part", "kind").collect()
    stitched, last = [], None
    for row in sorted(edges, key=lambda r: (r.part, 0 if r.kind == "first" else 1)):
        if row.kind == "first":
            if last is not None and last[key] == row[key]:
                stitched.append((row[key], last["from_value"], row["to_value"]))
        else:
            last = row
    inner = tagged.where(F.col("kind") == "pair").select(key, "from_value", "to_value")
    cross = spark.createDataFrame(stitched, StructType([
        StructField(key, key_type), StructField("from_value", value_type), StructField("to_value", value_type),
    ]))
    return inner.unionByName(cross)
