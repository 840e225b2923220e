"""Late rows and daily changes: every date equals its full build, however it was reached."""

import datetime as dt

from pyspark.sql import functions as F

from strata.plans import detail, ods, reports, restatement
from strata.plans.raw import RawLayer, from_extracts
from strata.storage import tables

NAMES = ("po_order_item", "po_order", "po_item_detail")


def test_restatement_equals_full_builds(spark, odd, tmp_path):
    raw, warehouse = from_extracts(spark, odd), str(tmp_path)
    extract, first = dt.date(2026, 11, 20), dt.date(2026, 11, 14)
    days = [first + dt.timedelta(days=i) for i in range(5)]

    def built(day, until):
        rows = detail.po_item_wide(*[raw.table(t).where(F.col("pt") <= F.lit(until)) for t in NAMES], day).collect()
        return {r.order_item_id: r for r in rows}

    for day in (days[0], days[-1]):
        detail.build_po_item_wide(raw, warehouse, day)
    report = f"{warehouse}/ads/ads_purchaser_category_sales"
    tables.write_partition(spark.createDataFrame([("stale",)], "pur_id string"), report, "_pt", days[-1])
    expected, full = set(), {}
    for day in days:
        old, full[day] = built(day, extract - dt.timedelta(days=1)), built(day, extract)
        for key in old.keys() | full[day].keys():
            a, b = old.get(key), full[day].get(key)
            if a != b:
                kind = "added" if a is None else "removed" if b is None else "changed"
                expected.add((day, key, kind, a and a.item_total_amount, b and b.item_total_amount))
    for _ in range(2):
        found = restatement.restate(raw, warehouse, extract, first).collect()
        assert expected and len(found) == len(expected) and {tuple(r) for r in found} == expected
    for day in {e[0] for e in expected}:
        stored = detail.po_columns(detail.read_po_item_wide(spark, warehouse, day)).collect()
        assert len(stored) == len(full[day]) and {r.order_item_id: r for r in stored} == full[day]
    assert days[-1] in {e[0] for e in expected}
    wide = detail.po_columns(detail.read_po_item_wide(spark, warehouse, days[-1]))
    sales = reports.category_sales(wide, reports.DEFAULT_THRESHOLD)
    assert tables.read_partition(spark, report, sales.schema, "_pt", days[-1]).exceptAll(sales).isEmpty()


def test_days_built_from_earlier_ones_equal_full_builds(spark, odd, tmp_path, monkeypatch):
    extracts, warehouse = from_extracts(spark, odd), str(tmp_path)
    raw = RawLayer(spark, source_dir=odd, warehouse=warehouse)
    advanced, taken = detail._advanced, []

    def watched(*args):
        wide = advanced(*args)
        taken.append(wide is not None)
        return wide

    monkeypatch.setattr(detail, "_advanced", watched)

    def load(first, last):
        days = [dt.date(2026, 11, first) + dt.timedelta(days=i) for i in range(last - first + 1)]
        for table in NAMES:
            ods.load_extract_days(extracts, warehouse, table, days)

    def check(day):
        got = detail.po_columns(detail.build_po_item_wide(raw, warehouse, day))
        full = detail.po_item_wide(*[raw.table(t) for t in NAMES], day)
        assert got.count() > 0 and got.exceptAll(full).isEmpty() and full.exceptAll(got).isEmpty()

    load(1, 12)
    check("2026-11-10")
    load(13, 22)  # brings late rows of earlier dates too
    for day in ("2026-11-20", "2026-11-15", "2026-11-10", "2026-11-21"):
        check(day)
    assert taken == [False, True, True, False, True]
    ods.load_extract_days(extracts, warehouse, "po_order", [dt.date(2026, 11, 5)])  # loaded again: no earlier date can serve
    check("2026-11-22")
    assert not taken[-1]
