"""Source-quality profiles and skew-safe operators against reference SQL."""

import pytest
from pyspark.sql import functions as F

from strata.plans import quality as q
from strata.plans import warehouse as wh
from strata.plans.sql import load
from strata.sources.range_extract import run_source_range_extract, slice_bounds
from strata.sources.tables import read_table
from tests.helpers import assert_same, duck_rows

CASES = [
    (q.run_duplicate_extract_report, "duplicate_extract_report", {}),
    (q.run_late_arrival_report, "late_arrival_report", {}),
    (q.run_status_code_profile, "status_code_profile", {}),
    (q.run_tenant_skew_profile, "tenant_skew_profile", {"threshold": 0.05}),
    (q.run_line_amount_mismatch, "line_amount_mismatch", {}),
    (q.run_order_status_transitions, "order_status_transitions", {}),
    (q.run_orphan_order_lines, "orphan_order_lines", {}),
    (q.run_join_cardinality_audit, "join_cardinality_audit", {}),
    (q.run_skew_safe_tenant_aggregate, "skew_safe_tenant_aggregate", {}),
    (q.run_skew_safe_line_join, "skew_safe_line_join", {}),
    (wh.run_ods_type_normalize, "ods_type_normalize", {}),
    (run_source_range_extract, "source_range_extract", {}),
]


@pytest.mark.parametrize("job,sql_name,params", CASES, ids=[c[1] for c in CASES])
def test_matches_reference(spark, sf01, odd, job, sql_name, params):
    assert assert_same(job(spark, sf01), sf01, load(sql_name, **params)) > 0
    assert_same(job(spark, odd), odd, load(sql_name, **params))


def test_null_profile_counts(spark, sf01):
    got = {(r.table_name, r.column_name): (r.rows, r.nulls) for r in q.run_column_null_profile(spark, sf01).collect()}
    _, rows = duck_rows(sf01, "SELECT count(*), count(*) - count(remark), count(*) - count(status) FROM po_order")
    n, remark_nulls, status_nulls = rows[0]
    assert got[("po_order", "remark")] == (n, remark_nulls)
    assert got[("po_order", "status")] == (n, status_nulls)
    assert got[("po_order", "pt")] == (n, 0)
    assert len([k for k in got if k[0] == "ship_item"]) == 18


@pytest.mark.parametrize("n", [1, 3, 7])
def test_range_extract_independent_of_slices(spark, odd, n):
    assert_same(run_source_range_extract(spark, odd, slices=n), odd, load("source_range_extract"))


def test_slice_bounds_cover_range():
    assert slice_bounds(5, 14, 3) == [(5, 9), (9, 13), (13, 15)]
    assert slice_bounds(1, 1, 4) == [(1, 2)]


def test_salted_join_equals_plain_with_hot_and_null_keys(spark):
    from pyspark.sql import functions as F

    from strata.operators.skew import skew_safe_left_join

    fact = spark.range(0, 3000).select(
        F.col("id"),
        F.when(F.col("id") % 10 < 7, F.lit(None)).when(F.col("id") % 10 < 9, F.lit(1)).otherwise(F.col("id") % 5).alias("k"),
    )
    dim = spark.createDataFrame([(1, "hot"), (2, "b"), (3, None), (3, "dup")], "k2 long, name string")
    salted = skew_safe_left_join(fact, dim, "k", "k2", salt_cols=("id",), salts=8, hot_share=0.05, broadcast_limit=0)
    plain = fact.join(dim, fact["k"] == dim["k2"], "left").drop("k2")
    assert sorted(salted.collect()) == sorted(plain.select(*salted.columns).collect())


def test_consecutive_pairs_with_a_hot_group_over_many_partitions(spark):
    from pyspark.sql import functions as F

    from strata.operators.sequence import consecutive_pairs

    # one hot group holding most rows, plus small groups and a NULL value
    df = spark.range(0, 5000).select(
        F.when(F.col("id") < 4000, F.lit(1)).otherwise(F.col("id") % 7 + 2).alias("k"),
        F.col("id").alias("t"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise((F.col("id") % 3).cast("string")).alias("v"),
    )
    got = sorted((tuple(map(str, r)) for r in consecutive_pairs(df, "k", "t", "v", partitions=13).collect()))
    rows = sorted(((r.k, r.t, r.v) for r in df.collect()), key=lambda x: (x[0], x[1]))
    want = sorted((str(a[0]), str(a[2]), str(b[2])) for a, b in zip(rows, rows[1:]) if a[0] == b[0])
    assert got == want


def test_mismatches_vanish_with_the_delivery_that_mends_them(spark, odd, tmp_path):
    items, path = read_table(spark, odd, "po_order_item"), f"{tmp_path}/mismatch"
    assert q.store_amount_mismatches(items, path).count() > 0
    mended = items.withColumn("tax_included_amount", F.lit(None).cast("decimal(18,4)"))
    assert q.store_amount_mismatches(mended, path).count() == 0
