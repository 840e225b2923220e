"""Approximate aggregates stay within their stated error against exact answers."""

import math

from strata.plans import warehouse as wh
from strata.plans.sql import warehouse as ref_sql
from tests.helpers import duck_rows


def _exact_suppliers(source):
    _, rows = duck_rows(source, f"SELECT category_name, count(DISTINCT supplier_id) FROM ({ref_sql('po_item_wide')}) "
                                "GROUP BY category_name")
    return {r[0]: r[1] for r in rows}


def test_distinct_suppliers_within_bounds(spark, sf01, odd):
    for source in (sf01, odd):
        exact = _exact_suppliers(source)
        got = {r.category_name: r.suppliers for r in wh.run_approx_distinct_suppliers_per_category(spark, source).collect()}
        assert set(got) == set(exact)
        for cat, n in exact.items():
            if n < 100:
                assert got[cat] == n, cat
            else:
                assert abs(got[cat] - n) <= 0.05 * n, cat


def test_distinct_sketch_on_many_values(spark):
    from pyspark.sql import functions as F

    from strata.plans.reports import approx_suppliers_per_category

    df = spark.range(0, 200_000).select(
        (F.col("id") % 3).cast("string").alias("category_name"), (F.col("id") % 50_000).alias("supplier_id")
    )
    got = {r.category_name: r.suppliers for r in approx_suppliers_per_category(df).collect()}
    for n in got.values():
        assert abs(n - 50_000) <= 0.05 * 50_000


def test_quantiles_rank_bounds(spark, sf01, odd):
    for source in (sf01, odd):
        _, rows = duck_rows(source, f"SELECT pur_id, item_total_amount FROM ({ref_sql('po_item_wide')})")
        per = {}
        for pur, amount in rows:
            per.setdefault(pur, []).append(float(amount))
        got = {r.pur_id: r for r in wh.run_approx_line_amount_quantiles(spark, source).collect()}
        assert set(got) == set(per)
        for pur, values in per.items():
            values.sort()
            n = len(values)
            r = got[pur]
            assert r.lines == n
            for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
                lo = sum(1 for x in values if x < float(v))
                hi = sum(1 for x in values if x <= float(v))
                # some position of the returned value among the sorted amounts lies within (q +- 0.01) n
                assert lo <= math.ceil((q + 0.01) * n) and hi >= math.floor((q - 0.01) * n), (pur, q)
