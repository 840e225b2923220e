"""Exact inner-product search against a plain computation over all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import inner_products


def brute(rows, k):
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in usable:
        if q % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [8, 1024])
def test_equals_all_pairs(spark, block):
    rng = random.Random(3)
    rows = [(i, [float(np.float32(rng.gauss(0, 1 + i % 3))) for _ in range(6)]) for i in range(130)]
    rows += [(200 + i, rows[5][1]) for i in range(20)]  # equal vectors: ties
    rows += [(300, None), (310, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (320, [math.nan] * 6), (330, [math.inf] + [0.0] * 5), (340, [0.0] * 6)]
    rows += [(400 + i, [float(i % 7), 1.0, -2.0]) for i in range(25)] + [(500, [])]  # other widths
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, score int")
    got = inner_products.top_products(table, F.col("vec_id") % 10 == 0, block=block)
    assert sorted(map(tuple, got.collect())) == brute(rows, 5)


def test_few_and_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    is_query = F.col("vec_id") % 10 == 0
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], schema)
    assert [tuple(r) for r in inner_products.top_products(few, is_query).collect()] == [(0, 1, 1, 128 * 256)]
    assert inner_products.top_products(few.where("false"), is_query).count() == 0
