"""Reports from a plan: refused plans, added fields and recorded tables."""

import pytest

from strata.plans import detail, search
from strata.plans.planned_reports import ORDER_DETAIL, PlanError, build_report, run_report_build_from_plan
from strata.plans.sql import warehouse as ref_sql
from strata.plans.warehouse import run_dwd_po_item_wide_df, warehouse_for
from tests.helpers import assert_same

REFUSED = [
    ORDER_DETAIL._replace(fields=("po_order_item.colour",)),
    ORDER_DETAIL._replace(fields=("po_order_item.is_deleted",)),
    ORDER_DETAIL._replace(fields=("po_order_item.id", "ship_item.id")),
    ORDER_DETAIL._replace(group="ship"),
    ORDER_DETAIL._replace(source="ods_po_order"),
    ORDER_DETAIL._replace(name="ods_report"),
]


@pytest.mark.parametrize("plan", REFUSED)
def test_refused_plans(spark, odd, plan):
    with pytest.raises(PlanError):
        build_report(spark, odd, plan)


def test_report_from_plan(spark, odd):
    early = build_report(spark, odd, ORDER_DETAIL._replace(fields=("po_order.code",), decoded={}), "2026-11-20")
    assert early.columns == ["_pt", "pur_id", "po_order_code"]
    for _ in range(2):
        assert assert_same(run_report_build_from_plan(spark, odd), odd, ref_sql("planned_report")) > 0
    wide = detail.read_po_item_wide(spark, warehouse_for(spark, odd), "2026-11-20")
    assert wide.where("po_order_code is not null").count() > 0 and wide.where("item_currency is not null").count() == 0
    assert_same(run_dwd_po_item_wide_df(spark, odd), odd, ref_sql("po_item_wide"))
    found = search.run_catalog_text_search(spark, odd, recorded=True)
    index = search.CatalogIndex(spark, warehouse_for(spark, odd), search.hashed(), "")
    hits = index.search(spark.createDataFrame([(1, "dws_po_order_detail_df planned report")], "request_id long, entity string"))
    assert found.count() > 0 and "dws_po_order_detail_df" in {r.table_name for r in hits.collect()}
