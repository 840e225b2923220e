"""Streaming jobs: results equal the batch definition, whatever the arrival order and restarts."""

import tempfile

import pytest

from strata.plans.sql import load
from strata.sources.tables import read_table
from strata.streaming import jobs
from tests.helpers import assert_same


def _deliver(spark, source, table, folder, part):
    """Write one slice of an extract as new files of a stream folder (latest extract days first)."""
    df = read_table(spark, source, table)
    days = sorted(r[0] for r in df.select("pt").distinct().collect())
    half = days[len(days) // 2]
    rows = df.where(df.pt >= half) if part == 0 else df.where(df.pt < half)
    rows.repartition(3).write.mode("append").parquet(folder)


CASES = [
    ("po_order", jobs.extract_dedup, "stream_extract_dedup", {}),
    ("po_order_item", jobs.tenant_daily_changes, "stream_tenant_daily_changes", {}),
    ("ship_header", jobs.shipment_arrivals, "stream_shipment_arrivals_daily", {}),
    ("po_order_item", jobs.item_current_state, "current_state", {"table": "po_order_item", "bizdate": "2099-01-01"}),
]


@pytest.mark.parametrize("table,job,sql_name,params", CASES, ids=[c[2] for c in CASES])
def test_stream_with_restart_matches_batch(spark, odd, table, job, sql_name, params):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    warehouse = tempfile.mkdtemp(prefix="stream-wh-")
    _deliver(spark, odd, table, folder, 0)
    job(spark, folder, warehouse, max_files=1)
    _deliver(spark, odd, table, folder, 1)
    job(spark, folder, warehouse, max_files=1)
    out = job(spark, folder, warehouse, max_files=2)
    assert_same(out, odd, load(sql_name, **params))


def test_quarantine_with_restart(spark, odd):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    warehouse = tempfile.mkdtemp(prefix="stream-wh-")
    _deliver(spark, odd, "po_order_item", folder, 0)
    jobs.late_row_quarantine(spark, folder, warehouse, max_files=1)
    _deliver(spark, odd, "po_order_item", folder, 1)
    out = jobs.late_row_quarantine(spark, folder, warehouse, max_files=1)
    assert_same(out, odd, load("late_row_quarantine", allowed_lag=2))
    out = jobs.late_row_quarantine(spark, folder, warehouse)
    assert_same(out, odd, load("late_row_quarantine", allowed_lag=2))


@pytest.mark.parametrize("job,sql_name,params", [
    (jobs.run_stream_extract_dedup, "stream_extract_dedup", {}),
    (jobs.run_stream_tenant_daily_changes, "stream_tenant_daily_changes", {}),
    (jobs.run_stream_shipment_arrivals_daily, "stream_shipment_arrivals_daily", {}),
    (jobs.run_late_row_stream_quarantine, "late_row_quarantine", {"allowed_lag": 2}),
])
def test_registered_streams_at_sf001(spark, sf01, job, sql_name, params):
    assert assert_same(job(spark, sf01), sf01, load(sql_name, **params)) > 0
