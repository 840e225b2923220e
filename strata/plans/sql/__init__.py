"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file computes one result directly from the source tables, registered
as views under their own names; tests compare the Spark jobs with it.
Placeholders in braces are filled by ``load``.
"""

from __future__ import annotations

from importlib import resources


def load(name: str, **params) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for key, value in params.items():
        text = text.replace("{" + key + "}", str(value))
    return text


def _quoted(values) -> str:
    return ", ".join("'" + v.strip().lower().replace("'", "''") + "'" for v in values)


def warehouse(name: str, bizdate="2026-11-30", threshold=1000, categories=("手机", "家电"), n=3) -> str:
    """Reference SQL of a warehouse job with its upstream steps inlined."""
    wide = load("po_item_wide", bizdate=bizdate)
    ship = load("ship_item_wide", bizdate=bizdate)
    sales = load("purchaser_category_sales", bizdate=bizdate, threshold=threshold, po_item_wide=wide)
    fulfil = load("order_fulfilment", bizdate=bizdate, po_item_wide=wide, ship_item_wide=ship)
    parts = {
        "po_item_wide": wide,
        "ship_item_wide": ship,
        "purchaser_category_sales": sales,
        "sales_detail_report": load("sales_detail_report", bizdate=bizdate, po_item_wide=wide,
                                    categories=_quoted(categories)),
        "sales_kv_report": load("sales_kv_report", purchaser_category_sales=sales),
        "purchaser_month_metrics": load("purchaser_month_metrics", po_item_wide=wide),
        "top_categories_per_purchaser": load("top_categories_per_purchaser", po_item_wide=wide, n=n),
        "order_fulfilment": fulfil,
        "supplier_fulfilment": load("supplier_fulfilment", po_item_wide=wide, order_fulfilment=fulfil),
        "document_union": load("document_union", bizdate=bizdate),
    }
    parts["report_add_creator_name"] = load("report_add_creator_name", bizdate=bizdate,
                                            sales_detail_report=parts["sales_detail_report"])
    parts["warehouse_daily_build"] = load("warehouse_daily_build", bizdate=bizdate, **{
        k: parts[k] for k in ("po_item_wide", "ship_item_wide", "purchaser_category_sales", "sales_detail_report",
                              "order_fulfilment")})
    parts["ods_daily_load"] = load("ods_daily_load", bizdate=bizdate)
    parts["supplier_on_time_rate"] = load("supplier_on_time_rate", ship_item_wide=ship)
    parts["order_full_snapshot"] = load("order_full_snapshot", bizdate=bizdate)
    parts["tenant_order_status_mix"] = load("tenant_order_status_mix", order_full_snapshot=parts["order_full_snapshot"])
    parts["order_item_increment"] = load("order_item_increment", bizdate=bizdate)
    parts["order_current_state"] = load("current_state", table="po_order", bizdate=bizdate)
    parts["order_item_current_state"] = load("current_state", table="po_order_item", bizdate=bizdate)
    groups = {n: load(n, bizdate=bizdate) for n in ("contract_wide", "settlement_wide", "receipts", "user_dimension")}
    for report in ("contract_execution", "order_three_way_match", "order_lifecycle"):
        parts[report] = load(report, bizdate=bizdate, po_item_wide=wide, ship_item_wide=ship, **groups)
    parts["planned_report"] = load("planned_report", bizdate=bizdate, po_item_wide=wide)
    return (parts | groups)[name]


def snapshots(name: str, first="2026-11-01", last="2026-11-30", as_of="2026-11-30", days=7) -> str:
    """Reference SQL of the snapshot backfill and its retention."""
    backfill = load("snapshot_backfill", first=first, last=last)
    if name == "snapshot_backfill":
        return backfill
    return load("snapshot_ttl_expire", snapshot_backfill=backfill, as_of=as_of, days=days)


def catalog(name: str, **params) -> str:
    """Reference SQL of a catalog job, on top of the winning metadata files."""
    win = load("catalog_winning_files")
    parts = {
        "lineage": load("catalog_lineage", win=win),
        "relations": load("catalog_relations", win=win),
        "columns": load("catalog_columns", win=win),
    }
    return load(name, win=win, **parts, **params)


def search(name: str, k: int = 8) -> str:
    """Reference SQL of the search jobs."""
    top = load("vector_top_k", k=k)
    if name == "vector_top_k":
        return top
    lineage = "true" if name == "related_tables_search" else "false"
    return load("related_tables", vector_top_k=top, win=load("catalog_winning_files"), with_lineage=lineage)
