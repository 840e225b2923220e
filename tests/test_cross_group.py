"""Contract, settlement and user tables and the reports across groups."""

import datetime as dt
from decimal import Decimal

import pytest

from strata.plans import cross_group as cg
from strata.plans.group_details import  contract_rows, load_users
from strata.plans.sql import warehouse as ref_sql
from strata.sources.schemas import schema_of
from strata.sources.tables import read_table
from tests.helpers import assert_same

CASES = [
    (cg.run_dwd_contract_wide_df, "contract_wide"),
    (cg.run_dwd_settlement_wide_df, "settlement_wide"),
    (cg.run_dim_user_df, "user_dimension"),
    (cg.run_ads_contract_execution, "contract_execution"),
    (cg.run_ads_order_three_way_match, "order_three_way_match"),
    (cg.run_ads_order_lifecycle, "order_lifecycle"),
]


@pytest.mark.parametrize("job,sql_name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference(spark, sf01, odd, job, sql_name):
    for source in (sf01, odd):
        assert assert_same(job(spark, source), source, ref_sql(sql_name)) > 0
    assert_same(job(spark, odd, "2026-11-15"), odd, ref_sql(sql_name, bizdate="2026-11-15"))


def test_contract_lines_keep_their_places(spark):
    at, day = dt.datetime(2026, 1, 5), dt.date(2026, 1, 5)
    line = (7, 1, None, Decimal("2.9"), Decimal("0.335"))

    def contract(id, items, deleted=0, changed=at):
        return (id, None, "c", None, 3, " active ", None, "CNY", None, None, items, 1, None, at, changed, 1, deleted, day)

    rows = [contract(1, [None, line, None, line]), contract(2, [line], deleted=None), contract(3, None), contract(4, []),
            contract(5, [line]), contract(5, [line], 1, at + dt.timedelta(hours=1)), contract(6, [line], 0, at + dt.timedelta(days=1))]
    found = contract_rows(spark.createDataFrame(rows, schema_of("ct_contract")), day).collect()
    assert sorted((r.contract_id, r.line_number) for r in found) == [(1, 2), (1, 4)]
    r = found[0]
    assert (r.pur_id, r.contract_status, r.product_name, r.quantity, r.item_total_amount) == (None, "ACTIVE", "", 2, Decimal("0.67"))


def test_user_loads_replace_or_append(spark, odd, tmp_path):
    users = read_table(spark, odd, "sys_user")
    n = users.count()
    assert [load_users(users, str(tmp_path), day, append=append).count() for day, append in
            (("2026-11-29", False), ("2026-11-30", False), ("2026-11-30", False), ("2026-11-30", True), ("2026-11-29", False))] == [n, n, n, 2 * n, n]
    with pytest.raises(ValueError):
        load_users(users, str(tmp_path), "2026-11-30", {"id": "user_id", "nickname": "nickname"})
    assert load_users(users, str(tmp_path), "2026-11-28", {"id": "user_id"}).columns == ["_pt", "pur_id", "user_id", "create_time", "modify_time"]
