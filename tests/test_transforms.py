"""Cleaning transforms, the column-mapped raw load and metadata files."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.operators.transforms import audit_columns, null_defaults, project_columns, stamp_partition_tenant
from strata.plans import catalog
from strata.plans.ods import ods_load
from strata.sources.catalog_files import scan_metadata_files, write_metadata_files
from strata.sources.tables import read_table


def test_project_columns_renames_and_rejects(spark):
    df = spark.createDataFrame([(1, "a")], "id long, Name string")
    assert project_columns(df, {"id": "order_id", "Name": "name"}).columns == ["order_id", "name"]
    with pytest.raises(ValueError):
        project_columns(df, {"id": "OrderId"})
    with pytest.raises(ValueError):
        project_columns(df, {"nope": "x"})


def test_null_defaults_and_audit_columns(spark):
    df = spark.createDataFrame(
        [(None, None, None, None), ("x", 2, dt.datetime(2026, 11, 1), dt.datetime(2026, 11, 2))],
        "s string, n long, create_time timestamp_ntz, modify_time timestamp_ntz",
    )
    got = null_defaults(df, {"n": 0}).collect()
    assert (got[0].s, got[0].n, got[0].create_time) == ("", 0, None)
    load = dt.datetime(2026, 12, 1, 3, 0)
    rows = audit_columns(df, load).collect()
    assert rows[0].create_time == load and rows[1].modify_time == dt.datetime(2026, 11, 2)


def test_stamp_puts_date_and_tenant_first(spark):
    df = spark.createDataFrame([(7, None, 5), (8, 42, None)], "id long, purchaser_id long, tenant_id long")
    out = stamp_partition_tenant(df, dt.date(2026, 11, 30))
    assert out.columns[:2] == ["_pt", "pur_id"]
    assert [r.pur_id for r in out.orderBy("id").collect()] == ["5", "42"]


def test_ods_load_truncate_and_append(spark, odd):
    target = os.path.join(tempfile.mkdtemp(prefix="ods-"), "ods_sys_user")
    users = read_table(spark, odd, "sys_user")
    mapping = {"id": "id", "name": "user_name"}
    ods_load(users, target, mapping, truncate=True)
    ods_load(users, target, mapping, truncate=True)
    assert spark.read.parquet(target).count() == users.count()
    ods_load(users, target, mapping, truncate=False)
    assert spark.read.parquet(target).count() == 2 * users.count()
    assert spark.read.parquet(target).columns == ["id", "user_name"]


def test_metadata_files_round_trip(spark, sf01):
    root = tempfile.mkdtemp(prefix="meta-")
    win = catalog.winning_files(read_table(spark, sf01, "meta_table"))
    write_metadata_files(win, root)
    # a made-up broken metadata file, which the catalog must skip
    with open(os.path.join(root, "broken.json"), "w", encoding="utf-8") as fh:
        fh.write('{"ods_x": {"layer": ')
    scanned = scan_metadata_files(spark, root, pattern="*.{json,txt}")
    back = catalog.tables_list(catalog.winning_files(scanned)).drop("file_path")
    want = catalog.tables_list(win).drop("file_path")
    assert sorted(back.collect()) == sorted(want.collect())
    cols_back = catalog.columns_list(catalog.winning_files(scanned))
    assert sorted(cols_back.collect()) == sorted(catalog.columns_list(win).collect())
    assert scanned.where(F.col("columns").isNull()).count() == 1
