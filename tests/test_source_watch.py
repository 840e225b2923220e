"""Relations, deliveries and personal data found in the source rows, and what source changes can break."""

import datetime as dt
from collections import defaultdict

from strata.plans import audits, source_watch as sw
from strata.plans.catalog import winning_files
from strata.plans.quality import run_join_cardinality_audit
from strata.plans.sql import load
from strata.sources.schemas import schema_of
from strata.sources.tables import read_table
from tests.helpers import assert_same

AT = dt.datetime(2026, 1, 1)


def test_relations_by_values_alone(spark):
    later = AT + dt.timedelta(days=1)
    a = spark.createDataFrame([(1, 99, AT), (1, 10, later), (1, 10, later), (2, 11, AT), (3, None, AT)], "id long, renamed long, modify_time timestamp_ntz")
    b = spark.createDataFrame([(10, 1, AT), (11, 1, AT), (12, 2, AT), (13, 77, None)], "id long, x long, modify_time timestamp_ntz")
    found = {tuple(r) for r in sw.discover_relations({"a": a, "b": b}, 0.6).collect()}
    assert found == {("a", "renamed", "b", "1:1", 2, 2, 1.0), ("b", "x", "a", "n:1", 3, 2, 2 / 3)}


def test_odd_deliveries(spark):
    day = lambda i: dt.date(2026, 1, 1) + dt.timedelta(days=i)
    sizes = [10, 10, 12, 10, 20, 41, 4, 2, 0, 10]
    rows = [(k, None if i == 3 and k else "x", day(i)) for i, n in enumerate(sizes) for k in range(n)]
    df = spark.createDataFrame(rows, "id long, code string, pt date")
    found = {(r.pt, r.metric): (r.value, r.low, r.high) for r in sw.delivery_anomalies(sw.delivery_metrics("t", df), 3).collect()}
    assert found == {(day(3), "nulls.code"): (0.9, 0.0, 0.0), (day(5), "rows"): (41.0, 10.0, 20.0), (day(6), "rows"): (4.0, 10.0, 41.0),
                     (day(8), "rows"): (0.0, 2.0, 41.0), (day(9), "rows"): (10.0, 0.0, 4.0)}


def test_contact_data(spark):  # all values are made up for the test
    values = ["13812345678", "a 19912345678!", "113812345678", "12812345678", "x@y", "x@y.z", "x@y.zz", "a.b+c@d-e.f.com9", "", None]
    df = spark.createDataFrame([(v, "none") for v in values], "remark string, other string")
    assert {tuple(r) for r in sw.contact_columns("t", df).collect()} == {("t", "remark", "mobile", 9, 2, 2 / 9), ("t", "remark", "email", 9, 2, 2 / 9)}


def test_jobs_on_odd_tables(spark, odd):
    tags = sw.run_sensitive_column_tags(spark, odd)
    assert {"receiver_mobile", "agent_email"} <= {r.column_name for r in tags.collect()}
    sw.run_extract_anomaly_watch(spark, odd).collect()
    assert_same(run_join_cardinality_audit(spark, odd), odd, load("join_cardinality_audit"))


def catalog_rows(spark, tables):
    """Made-up metadata: name -> (columns, upstreams)."""
    rows = [(f"f/{n}", n, n.split("_")[0].upper(), None, None, None, None, None, [(c, "INT", None, True, False) for c in columns], None,
             (ups or [None])[0], [(u, None, "LEFT") for u in ups[1:]]) for n, (columns, ups) in tables.items()]
    return winning_files(spark.createDataFrame(rows, schema_of("meta_table")))


def test_field_trace_equals_plain_search(spark, odd):
    made_up = catalog_rows(spark, {
        "ods_a": (["x", "y"], []), "ods_b": (["x", None], []), "dwd_c": (["y", "y"], ["ods_a", "ods_b", "ads_loop"]),
        "ads_loop": (["x", "own"], ["dwd_c", "missing"]), "dws_e": (["z"], ["dwd_c", "ods_b"]),
    })
    for win in (made_up, winning_files(read_table(spark, odd, "meta_table"))):
        tables = {r.table_name: r for r in win.collect()}
        expected = set()
        for name, t in tables.items():
            if t.layer not in ("DWS", "ADS"):
                continue
            seen, ring, hops, nearest = {name}, [name], 0, {}
            while ring:
                hops += 1
                ring = {u for r in ring if r in tables for u in [tables[r].base_table, *[j.table for j in tables[r].joins or []]] if u} - seen
                seen |= ring
                for u in ring & tables.keys():
                    for c in {c.name for c in tables[u].columns if c.name is not None}:
                        if nearest.setdefault(c, hops) == hops:
                            expected.add((name, c, u, tables[u].layer, hops, c in {x.name for x in t.columns}))
        found = [tuple(r) for r in audits.report_field_trace(win).collect()]
        assert expected and len(found) == len(expected) and set(found) == expected


def test_change_impact(spark):
    win = catalog_rows(spark, {
        "ods_a": (["x", "y"], []), "ods_b": (["z", "k"], []), "ods_ok": (["x"], []),
        "dwd_one": (["x", "z", "q"], ["ods_a", "ods_b"]), "dwd_two": (["q"], ["ods_ok"]), "ads_both": (["y", "z"], ["dwd_one", "dwd_two", "ods_a"]),
        "ads_p": (["y"], ["ads_q", "ods_a"]), "ads_q": ([], ["ads_p"]), "ads_after": (["z"], ["ads_q"]),
    })
    drift = spark.createDataFrame([("ods_a", None, "table_removed"), ("ods_b", "z", "type_changed"), ("ods_ok", "n", "column_added")],
                                  "table_name string, column_name string, change string")
    found = {r.table_name: (r.layer, r.changed_upstreams, r.columns_at_risk, r.wave) for r in audits.change_impact(win, drift).collect()}
    assert found == {
        "dwd_one": ("DWD", 2, ["x", "z"], 1), "ads_both": ("ADS", 2, ["y", "z"], 2), "ads_p": ("ADS", 1, ["y"], None),
        "ads_q": ("ADS", 1, [], None), "ads_after": ("ADS", 1, [], None),
    }


def test_clean_up_job(spark, odd):
    from strata.plans.warehouse import run_stored_version_cleanup

    found = {(r.table_name, r.partition): r for r in run_stored_version_cleanup(spark, odd).collect()}
    assert found["dwd_po_order_snapshot_df", "2026-11-30"].removed >= 1
    assert ("dwd_po_order_snapshot_df", "2026-11-30") not in {(r.table_name, r.partition) for r in found.values() if r.left}
