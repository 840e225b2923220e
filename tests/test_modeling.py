"""Generic modelling steps."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.modeling import Joined, Relation, kv_report, lookup_names, top_n, union_converge, wide_table
from strata.plans.catalog import winning_files
from strata.plans.raw import from_extracts
from strata.plans.relation_wide import ORDER_WIDE, declared_relations, run_wide_table_from_relations, write_wide_table
from strata.plans.sql import load
from strata.sources.tables import read_table
from tests.helpers import assert_same

AT = dt.datetime(2026, 1, 1)


def test_wide_table_keeps_root_rows(spark):
    item = spark.createDataFrame([(1, 10, AT), (2, 10, AT), (3, None, AT), (4, 99, AT)], "id long, order_id long, modify_time timestamp_ntz")
    order = spark.createDataFrame([(10, "a", 5, AT)], "id long, code string, buyer long, modify_time timestamp_ntz")
    later = AT + dt.timedelta(hours=1)
    buyer = spark.createDataFrame([(7, 5, "old", AT), (8, 5, "b", later), (9, 5, "c", later), (6, None, "none", later)],
                                  "id long, number long, name string, modify_time timestamp_ntz")
    ship = spark.createDataFrame([(1, 1, AT), (2, 1, AT)], "id long, item_id long, modify_time timestamp_ntz")
    relations = [
        Relation("buyer", "number", "order", "buyer", "1 : n"),  # declared from the other side, two hops away
        Relation("order", "id", "item", "order_id", "1:n"),
        Relation("item", "id", "ship", "item_id", "1:n"),
    ]
    frames = {"item": item, "order": order, "buyer": buyer, "ship": ship}
    wide = wide_table("item", frames, relations, {"buyer": Joined("by", ("name",)), "order": Joined("order", ("code",))})
    assert wide.columns == ["id", "order_id", "modify_time", "by_name", "order_code"]
    assert sorted((r.id, r.order_code, r.by_name) for r in wide.collect()) == [(1, "a", "c"), (2, "a", "c"), (3, None, None), (4, None, None)]
    with pytest.raises(ValueError):
        wide_table("item", frames, relations, {"ship": Joined("ship", ("id",))})


def test_wide_table_of_the_order_group(spark, sf01, odd):
    for source in (sf01, odd):
        assert assert_same(run_wide_table_from_relations(spark, source), source, load("relation_wide", bizdate="2026-11-30")) > 0


def test_wide_table_refuses_other_groups(spark, odd, tmp_path):
    plan = ORDER_WIDE._replace(joined=dict(ORDER_WIDE.joined, ship_header=Joined("ship", ("id",))))
    with pytest.raises(ValueError, match="business group"):
        write_wide_table(from_extracts(spark, odd), str(tmp_path), plan, "2026-11-30")


def test_relations_can_come_from_the_catalog(spark, odd):
    win = winning_files(read_table(spark, odd, "meta_table"))
    found = declared_relations(win, ["ods_t00000_order_db_order_item", "ods_t00000_order_db_order"])
    assert found and all(isinstance(r, Relation) and r.left_column for r in found)


def test_lookup_union_top_and_kv(spark):
    facts = spark.createDataFrame([(1, 10, 11), (2, None, 10), (3, 12, 99)], "id long, creator long, modifier long")
    users = spark.createDataFrame([(10, "ann"), (11, "bo"), (12, None)], "id long, name string")
    named = lookup_names(facts, {"creator": "creator_name", "modifier": "modifier_name"}, users)
    got = {r.id: (r.creator_name, r.modifier_name) for r in named.collect()}
    assert got == {1: ("ann", "bo"), 2: (None, "ann"), 3: (None, None)}

    a = spark.createDataFrame([(1, "x")], "id long, code string")
    b = spark.createDataFrame([(1, 2.5)], "id long, amount double")
    u = union_converge({"a": a, "b": b})
    assert u.columns == ["source", "id", "code", "amount"] and u.count() == 2

    sales = spark.createDataFrame(
        [("t1", "c1", 5.0), ("t1", "c2", 5.0), ("t1", "c3", 1.0), ("t2", None, 3.0), ("t2", "c1", 3.0)],
        "t string, c string, v double",
    )
    ranked = {(r.t, r.rank): r.c for r in top_n(sales, "v", 2, per=["t"], tie=["c"]).collect()}
    assert ranked == {("t1", 1): "c1", ("t1", 2): "c2", ("t2", 1): "c1", ("t2", 2): None}

    kv = kv_report(sales.where(F.col("t") == "t1"), ["t", "c"], ["v"])
    assert sorted((r.c, r.metric, r.value) for r in kv.collect()) == [
        ("c1", "v", "5.0"), ("c2", "v", "5.0"), ("c3", "v", "1.0")]
