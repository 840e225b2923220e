"""Detail tables and reports against their reference SQL at sf0.01."""

import pytest

from strata.plans import warehouse as wh
from strata.plans.sql import warehouse as ref_sql
from tests.helpers import assert_same

CASES = [
    (wh.run_dwd_po_item_wide_df, "po_item_wide"),
    (wh.run_dwd_ship_item_wide_df, "ship_item_wide"),
    (wh.run_ads_purchaser_category_sales, "purchaser_category_sales"),
    (wh.run_dws_sales_detail_report, "sales_detail_report"),
    (wh.run_ads_sales_kv_report, "sales_kv_report"),
    (wh.run_dws_purchaser_month_metrics, "purchaser_month_metrics"),
    (wh.run_ads_top_categories_per_purchaser, "top_categories_per_purchaser"),
    (wh.run_ads_order_fulfilment, "order_fulfilment"),
    (wh.run_supplier_fulfilment_summary, "supplier_fulfilment"),
    (wh.run_po_ship_document_union, "document_union"),
    (wh.run_ads_supplier_on_time_rate, "supplier_on_time_rate"),
]


@pytest.mark.parametrize("job,sql_name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference(spark, sf01, job, sql_name):
    n = assert_same(job(spark, sf01), sf01, ref_sql(sql_name))
    assert n > 0


def test_odd_rows(spark, odd):
    for job, sql_name in CASES:
        assert_same(job(spark, odd), odd, ref_sql(sql_name))
