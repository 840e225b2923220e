"""Catalog flattening, cards, audits and graph jobs."""

import hashlib
import math
import re
from collections import defaultdict, deque

import pytest

from strata.plans import audits, catalog
from strata.plans.sql import catalog as catalog_sql
from tests.helpers import assert_same, duck_rows

CASES = [
    (catalog.run_catalog_tables_flatten, "catalog_tables", {}),
    (catalog.run_catalog_columns_flatten, "catalog_columns", {}),
    (catalog.run_catalog_relations_flatten, "catalog_relations", {}),
    (catalog.run_catalog_lineage_flatten, "catalog_lineage", {}),
    (catalog.run_table_cards, "table_cards", {}),
    (catalog.run_schema_harvest, "schema_harvest", {}),
    (audits.run_comment_coverage_audit, "comment_coverage_audit", {}),
    (catalog.run_scope_catalog_columns, "scope_catalog_columns", {"group": "po"}),
    (audits.run_layer_flow_audit, "layer_flow_audit", {}),
    (audits.run_group_isolation_audit, "group_isolation_audit", {}),
    (audits.run_naming_contract_audit, "naming_contract_audit", {}),
    (audits.run_column_reference_audit, "column_reference_audit", {}),
    (audits.run_lineage_closure, "lineage_closure", {}),
    (audits.run_wide_table_reach, "wide_table_reach", {}),
]


@pytest.mark.parametrize("job,sql_name,params", CASES, ids=[c[1] for c in CASES])
def test_matches_reference(spark, sf01, odd, job, sql_name, params):
    assert assert_same(job(spark, sf01), sf01, catalog_sql(sql_name, **params)) > 0
    assert_same(job(spark, odd), odd, catalog_sql(sql_name, **params))


def _winning(source):
    _, rows = duck_rows(source, "SELECT * FROM (" + catalog_sql("catalog_winning_files") + ")")
    return rows


def _lineage_edges(source):
    _, rows = duck_rows(source, catalog_sql("catalog_lineage"))
    edges = defaultdict(set)
    for t, up, _, _ in rows:
        if up is not None:
            edges[t].add(up)
    return edges


def _bfs(edges, start):
    seen, q = {}, deque([(start, 0)])
    while q:
        node, d = q.popleft()
        for nxt in edges.get(node, ()):
            if nxt not in seen:
                seen[nxt] = d + 1
                q.append((nxt, d + 1))
    return seen


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_lineage_closure_brute_force(spark, request, folder):
    source = request.getfixturevalue(folder)
    edges = _lineage_edges(source)
    expected = {(t, u, h) for t in edges for u, h in _bfs(edges, t).items()}
    got = {tuple(r) for r in audits.run_lineage_closure(spark, source).collect()}
    assert got == expected
    one = {tuple(r) for r in audits.run_lineage_closure(spark, source, max_hops=1).collect()}
    assert one == {(t, u, 1) for t in edges for u in edges[t]}


def test_wide_table_reach_brute_force(spark, sf01):
    _, rels = duck_rows(sf01, catalog_sql("catalog_relations"))
    edges = defaultdict(set)
    for t, _, target, _, _, card in rels:
        if card is not None and re.sub(r"\s+", "", card) in ("n:1", "1:1") and target is not None:
            edges[t].add(target)
    expected = {(t, u, h) for t in edges for u, h in _bfs(edges, t).items() if u != t}
    got = {tuple(r) for r in audits.run_wide_table_reach(spark, sf01).collect()}
    assert got == expected


def test_components_brute_force(spark, sf01):
    _, tabs = duck_rows(sf01, catalog_sql("catalog_tables"))
    names = {r[0] for r in tabs}
    _, rels = duck_rows(sf01, catalog_sql("catalog_relations"))
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for t, _, target, _, _, _ in rels:
        if target in names:
            a, b = find(t), find(target)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in names:
        groups[find(n)].append(n)
    expected = {(n, min(g), len(g)) for g in groups.values() for n in g}
    got = {tuple(r) for r in audits.run_catalog_relation_components(spark, sf01).collect()}
    assert got == expected


def _hash_vector(card, dim):
    tokens = re.findall(r"[^\W_]+", card.lower())
    counts = [0.0] * dim
    for t in tokens:
        counts[int(hashlib.md5(t.encode("utf-8")).hexdigest()[:8], 16) % dim] += 1
    norm = math.sqrt(sum(x * x for x in counts))
    return [x / norm if norm else 0.0 for x in counts]


def test_card_hash_embedding_brute_force(spark, sf01):
    cards = {r.table_name: r.card for r in catalog.run_table_cards(spark, sf01).collect()}
    got = {r.table_name: r.embedding for r in catalog.run_card_hash_embedding(spark, sf01, dim=64).collect()}
    assert set(got) == set(cards)
    for name, card in cards.items():
        want = _hash_vector(card, 64)
        assert all(abs(a - b) < 1e-6 for a, b in zip(got[name], want)), name


def test_card_hash_embedding_of_odd_texts(spark):
    from strata.plans.catalog import hash_embedding

    # made-up card texts for the test
    df = spark.createDataFrame([("none", "..."), ("cjk", "订单行 abc1 ABC1"), ("null", None)], "table_name string, card string")
    got = {r.table_name: r.embedding for r in hash_embedding(df, 8).collect()}
    assert got["none"] == [0.0] * 8 and got["null"] == [0.0] * 8
    assert abs(sum(x * x for x in got["cjk"]) - 1) < 1e-6
    assert sorted(got["cjk"], reverse=True)[0] == pytest.approx(2 / math.sqrt(5), rel=1e-6)
    assert got["cjk"] == pytest.approx(_hash_vector("订单行 abc1 ABC1", 8), abs=1e-6)


def test_relation_parsing_edge_cases(spark):
    from pyspark.sql import functions as F

    from strata.functions.catalog_text import port_parts, split_on_clause

    rows = spark.createDataFrame(
        [("a.x = b.y",), ("x = b.y",), ("no equals",), (None,), ("a.b.c=d.e = f",)], "o string"
    )
    l, r = split_on_clause(F.col("o"))
    got = [tuple(x) for x in rows.select(l, r).collect()]
    assert got == [("x", "y"), (None, "y"), (None, None), (None, None), ("c", "e = f")]
    ports = spark.createDataFrame([("db-my-table-f",), ("db-t",), ("db--f",), (None,)], "p string")
    got = [None if x.s is None else tuple(x.s) for x in ports.select(port_parts(F.col("p")).alias("s")).collect()]
    assert got == [("db", "my-table", "f"), None, None, None]


def _er_brute_force(source):
    import json

    _, rows = duck_rows(source, "SELECT export_id, body FROM er_export")
    out = []
    for export_id, body in rows:
        try:
            doc = json.loads(body)
        except (ValueError, TypeError):
            continue
        data = doc.get("data") if isinstance(doc, dict) else None
        if not isinstance(data, dict) or data.get("dbName") is None:
            continue
        uml = data.get("umlContent") or {}
        tables = [t.get("tableName") for t in (uml.get("tables") or []) if isinstance(t, dict)]
        if not tables:
            continue
        db = data["dbName"]

        def parse(end):
            port = (end or {}).get("port") if isinstance(end, dict) else None
            if port is None:
                return None
            parts = port.split("-")
            if len(parts) < 3 or any(p == "" for p in parts):
                return None
            return parts[0], "-".join(parts[1:-1]), parts[-1]

        for e in uml.get("edges") or []:
            s, t = parse(e.get("source")), parse(e.get("target"))
            if s is None or t is None:
                continue
            label = e.get("label")
            text = label.get("text") if isinstance(label, dict) else None
            card = "1:n" if text is None else re.sub(r"\s+", "", text)
            sname, tname = f"ods_{s[0]}_{s[1]}", f"ods_{t[0]}_{t[1]}"
            if s[1] in tables:
                out.append((export_id, f"ods_{db}_{s[1]}", tname, f"{sname}.{s[2]} = {tname}.{t[2]}", card))
            if t[1] in tables:
                out.append((export_id, f"ods_{db}_{t[1]}", sname, f"{tname}.{t[2]} = {sname}.{s[2]}",
                            ":".join(reversed(card.split(":")))))
    return sorted(out)
