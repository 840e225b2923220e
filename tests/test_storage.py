"""Dated tables under stopped writes, rewrites and retention, and values in a session with daylight saving."""

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import DateType, LongType, StructField, StructType

from strata.operators.transforms import null_defaults
from strata.plans import ods, quality
from strata.storage import files, tables

SCHEMA = StructType([StructField("_pt", DateType()), StructField("id", LongType())])


def rows(df):
    return sorted((str(r._pt), r.id) for r in df.collect())


def test_stopped_write_is_no_partition(spark, tmp_path):
    table = f"{tmp_path}/t"
    tables.write_partition(spark.range(2), table, "_pt", dt.date(2026, 1, 1))
    # what a write leaves that stopped before it was published
    spark.range(9).write.parquet(f"{table}/_pt=2026-01-02/_v=stopped")
    spark.range(9).write.parquet(f"{table}/_pt=2026-01-01/_v=stopped")
    assert tables.partitions(spark, table, "_pt") == ["2026-01-01"]
    assert rows(tables.read_table(spark, table, SCHEMA, "_pt")) == [("2026-01-01", 0), ("2026-01-01", 1)]


def test_open_result_survives_rewrite_and_retention(spark, tmp_path):
    table, day = f"{tmp_path}/t", dt.date(2026, 1, 1)
    tables.write_partition(spark.range(2), table, "_pt", day)
    before = tables.read_partition(spark, table, SCHEMA, "_pt", day)
    tables.write_partition(spark.range(5, 6), table, "_pt", day)
    after = tables.read_partition(spark, table, SCHEMA, "_pt", day)
    assert tables.expire(spark, table, "_pt", dt.date(2026, 1, 9), 7) == ["2026-01-01"]
    assert tables.expire(spark, table, "_pt", dt.date(2026, 1, 9), 7) == []
    assert rows(before) == [("2026-01-01", 0), ("2026-01-01", 1)] and rows(after) == [("2026-01-01", 5)]
    assert tables.read_partition(spark, table, SCHEMA, "_pt", day).count() == 0


def test_several_dates_in_one_write(spark, tmp_path):
    table = f"{tmp_path}/t"
    days = [dt.date(2026, 1, d) for d in (1, 2, 3)]
    df = spark.createDataFrame([(days[0], 1), (days[2], 3)], SCHEMA)
    tables.write_partitions(df, table, "_pt", days)
    assert tables.partitions(spark, table, "_pt") == [d.isoformat() for d in days]
    assert rows(tables.read_table(spark, table, SCHEMA, "_pt")) == [("2026-01-01", 1), ("2026-01-03", 3)]


def test_times_stay_in_a_session_with_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:15.25' AS t")
        assert ods.type_normalize(df).first().t == dt.datetime(2026, 3, 8, 2, 30, 15)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_null_numbers_become_zero(spark):
    df = spark.createDataFrame([(None, None, None)], "n long, d decimal(18,4), t timestamp")
    assert tuple(null_defaults(df).first()) == (0, Decimal("0.0000"), None)


def test_difference_keeps_every_digit(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 1), Decimal("1.2345"), Decimal("2.3457"), Decimal("5.0000"), dt.date(2026, 1, 2))],
        "id long, modify_time timestamp_ntz, count decimal(18,4), tax_included_price decimal(18,4), tax_included_amount decimal(18,4), pt date",
    )
    row = quality.amount_mismatches(df).first()
    assert row.expected == Decimal("2.89576665") and row.difference == Decimal("2.10423335")


def test_added_rows_and_removal_of_replaced_versions(spark, tmp_path):
    table, day, now = f"{tmp_path}/t", dt.date(2026, 1, 1), dt.timedelta(0)
    tables.write_partition(spark.range(1), table, "_pt", day)
    tables.write_partition(spark.range(2, 3), table, "_pt", day, add=True)
    assert rows(tables.read_table(spark, table, SCHEMA, "_pt")) == [("2026-01-01", 0), ("2026-01-01", 2)]
    assert tables.remove_replaced(spark, table, "_pt", now) == []
    opened = tables.read_partition(spark, table, SCHEMA, "_pt", day)
    tables.write_partition(spark.range(5, 6), table, "_pt", day)
    spark.range(9).write.parquet(f"{table}/_pt=2026-01-01/_v=unfinished")
    assert tables.remove_replaced(spark, table, "_pt") == [] and opened.count() == 2  # within the grace period
    assert [(r.value, r.removed, r.left) for r in tables.remove_replaced(spark, table, "_pt", now)] == [("2026-01-01", 2, [])]
    assert len(files.list_dirs(spark, f"{table}/_pt=2026-01-01")) == 2
    tables.expire(spark, table, "_pt", dt.date(2026, 2, 1), 7)
    assert tables.remove_replaced(spark, table, "_pt", now)[0].removed == 1


def test_versions_of_earlier_runs_are_named_and_left(spark, tmp_path, monkeypatch):
    table, day = f"{tmp_path}/t", dt.date(2026, 1, 1)
    tables.write_partition(spark.range(1), table, "_pt", day)
    monkeypatch.setattr(tables, "_made_here", set())
    tables.write_partition(spark.range(2), table, "_pt", day)
    found = tables.remove_replaced(spark, table, "_pt", dt.timedelta(0))
    assert [r.removed for r in found] == [0] and files.exists(spark, found[0].left[0])
