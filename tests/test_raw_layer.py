"""Raw-layer loads, current-state merges, snapshots, retention and the daily build."""

import datetime as dt
import tempfile

import pytest

from strata.plans import detail, ods
from strata.plans import warehouse as wh
from strata.plans.raw import from_extracts, ods_path
from strata.plans.sql import snapshots as snap_sql
from strata.plans.sql import warehouse as ref_sql
from strata.sources.schemas import schema_of
from strata.sources.tables import read_table
from strata.storage import tables
from tests.helpers import assert_same, duck_rows

CASES = [
    (wh.run_ods_daily_load, "ods_daily_load"),
    (wh.run_order_current_state_merge, "order_current_state"),
    (wh.run_order_item_current_state_merge, "order_item_current_state"),
    (wh.run_order_full_snapshot_df, "order_full_snapshot"),
    (wh.run_order_item_increment_di, "order_item_increment"),
    (wh.run_report_add_creator_name, "report_add_creator_name"),
    (wh.run_warehouse_daily_build, "warehouse_daily_build"),
    (wh.run_ads_tenant_order_status_mix, "tenant_order_status_mix"),
]


@pytest.mark.parametrize("job,sql_name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference(spark, sf01, odd, job, sql_name):
    assert assert_same(job(spark, sf01), sf01, ref_sql(sql_name)) > 0
    assert_same(job(spark, odd), odd, ref_sql(sql_name))
    assert_same(job(spark, odd), odd, ref_sql(sql_name))


def test_snapshot_backfill_and_retention(spark, sf01):
    assert assert_same(wh.run_snapshot_backfill(spark, sf01), sf01, snap_sql("snapshot_backfill")) == 30
    assert assert_same(wh.run_snapshot_ttl_expire(spark, sf01), sf01, snap_sql("snapshot_ttl_expire")) == 7
    assert assert_same(wh.run_snapshot_ttl_expire(spark, sf01), sf01, snap_sql("snapshot_ttl_expire")) == 7


def test_backfill_resumes_with_missing_dates(spark, odd):
    warehouse = tempfile.mkdtemp(prefix="wh-")
    raw = from_extracts(spark, odd)
    assert len(ods.backfill_order_snapshots(raw, warehouse, "2026-11-01", "2026-11-10")) == 10
    assert len(ods.backfill_order_snapshots(raw, warehouse, "2026-11-01", "2026-11-30")) == 20
    assert ods.backfill_order_snapshots(raw, warehouse, "2026-11-01", "2026-11-30") == []
    days = [dt.date(2026, 11, 1) + dt.timedelta(days=i) for i in range(30)]
    got = ods.partition_summary(spark, ods.snapshot_path(warehouse), ods.ORDER_SNAPSHOT_SCHEMA, days)
    assert_same(got, odd, snap_sql("snapshot_backfill"))


def test_backfill_follows_late_orders(spark, odd, tmp_path):
    orders, warehouse = read_table(spark, odd, "po_order"), f"{tmp_path}/warehouse"
    orders.where("pt <= '2026-11-20'").write.parquet(f"{tmp_path}/po_order.parquet")
    raw = from_extracts(spark, str(tmp_path))
    ods.backfill_order_snapshots(raw, warehouse, "2026-11-01", "2026-11-30")
    orders.where("pt > '2026-11-20'").write.mode("append").parquet(f"{tmp_path}/po_order.parquet")
    ods.backfill_order_snapshots(raw, warehouse, "2026-11-01", "2026-11-30")
    days = [dt.date(2026, 11, 1) + dt.timedelta(days=i) for i in range(30)]
    got = ods.partition_summary(spark, ods.snapshot_path(warehouse), ods.ORDER_SNAPSHOT_SCHEMA, days)
    assert_same(got, odd, snap_sql("snapshot_backfill"))


def test_merge_day_by_day_in_any_order_equals_one_merge(spark, odd):
    warehouse = tempfile.mkdtemp(prefix="wh-")
    raw = from_extracts(spark, odd)
    for day in ("2026-11-30", "2026-11-10", "2026-11-20", "2026-11-20"):
        ods.merge_current_state(raw, warehouse, "po_order", day)
    out = ods.merge_current_state(raw, warehouse, "po_order", "2026-11-30")
    assert_same(out, odd, ref_sql("order_current_state"))
    earlier = ods.merge_current_state(raw, warehouse, "po_order", "2026-11-15")
    assert_same(earlier, odd, ref_sql("order_current_state", bizdate="2026-11-15"))
    assert_same(out, odd, ref_sql("order_current_state"))


def test_daily_load_replaces_only_its_partition(spark, odd):
    warehouse = tempfile.mkdtemp(prefix="wh-")
    raw = from_extracts(spark, odd)
    d1, d2 = dt.date(2026, 11, 10), dt.date(2026, 11, 11)
    ods.ods_daily_load(raw, warehouse, d1)
    ods.ods_daily_load(raw, warehouse, d2)
    first = ods.ods_daily_load(raw, warehouse, d1).collect()
    assert sorted(tables.partitions(spark, ods_path(warehouse, "po_order"), "pt")) == [d1.isoformat(), d2.isoformat()]
    _, n = duck_rows(odd, "SELECT count(*) FROM po_order WHERE pt = DATE '2026-11-11'")
    stored = tables.read_partition(spark, ods_path(warehouse, "po_order"), schema_of("po_order"), "pt", d2)
    assert stored.count() == n[0][0]
    assert {r.table_name for r in first} == {"po_order", "po_order_info", "po_order_item", "po_item_detail",
                                               "ship_header", "ship_item"}


def test_empty_extract_day_gives_zero_row_partition(spark, odd):
    warehouse = tempfile.mkdtemp(prefix="wh-")
    out = ods.ods_daily_load(from_extracts(spark, odd), warehouse, "2030-01-01").collect()
    assert all(r.rows == 0 and r.distinct_ids == 0 for r in out) and len(out) == 6


def test_creator_column_reads_null_in_older_partitions(spark, odd):
    early = dt.date(2026, 11, 20)
    wh.sales_detail_report(spark, odd, early)
    wh.add_creator_name(spark, odd)
    warehouse = wh.warehouse_for(spark, odd)
    report = spark.read.option("mergeSchema", "true").parquet(f"{warehouse}/dws/dws_sales_detail_report")
    assert "creator_name" in report.columns
    assert report.where(report._pt == early).where(report.creator_name.isNotNull()).count() == 0


def test_reports_read_the_stored_detail_table_until_raw_rows_change(spark, odd, tmp_path):
    for table in ("po_order", "po_order_item", "po_item_detail"):
        spark.read.parquet(f"{odd}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    raw, warehouse, day = from_extracts(spark, str(tmp_path)), str(tmp_path / "warehouse"), dt.date(2026, 11, 30)
    first = detail.current_po_item_wide(raw, warehouse, day)
    assert detail.current_po_item_wide(raw, warehouse, day).inputFiles() == first.inputFiles()
    late = raw.table("po_order_item").limit(1)
    late.write.mode("append").parquet(f"{tmp_path}/po_order_item.parquet")
    assert detail.current_po_item_wide(raw, warehouse, day).inputFiles() != first.inputFiles()


def test_added_creator_stays_filled(spark, odd):
    wh.add_creator_name(spark, odd)
    for day in ("2026-11-30", "2026-11-29"):
        wh.daily_build(spark, odd, day)
        wide = detail.read_po_item_wide(spark, wh.warehouse_for(spark, odd), day)
        assert wide.where("creator_name is not null").count() > 0


def test_daily_build_resumes_after_failure(spark, odd, monkeypatch):
    from strata.plans import reports

    calls = {"n": 0}
    original = reports.sales_detail

    def failing(*a, **kw):
        calls["n"] += 1
        raise RuntimeError("stopped")

    monkeypatch.setattr(reports, "sales_detail", failing)
    with pytest.raises(RuntimeError):
        wh.daily_build(spark, odd, "2026-11-25")
    monkeypatch.setattr(reports, "sales_detail", original)
    out = wh.daily_build(spark, odd, "2026-11-25")
    assert_same(out, odd, ref_sql("warehouse_daily_build", bizdate="2026-11-25"))
    warehouse = wh.warehouse_for(spark, odd)
    state = wh.files.read_json(spark, f"{warehouse}/_runs/daily_build/2026-11-25/state.json")
    assert state["finished"] and "dwd_po_item_wide_df" in state["done"]
