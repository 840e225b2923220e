"""Vector search, related tables, IVF training and embeddings."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from strata.operators import vectors
from strata.plans import catalog, search
from strata.plans.sql import search as search_sql
from strata.sources.tables import read_table
from tests.helpers import assert_same, duck_rows


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_exact_top_k_matches_brute_force(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert assert_same(search.run_vector_top_k_exact(spark, source), source, search_sql("vector_top_k")) > 0


@pytest.mark.parametrize("name,job", [("sibling_expand", search.run_sibling_expand),
                                      ("related_tables_search", search.run_related_tables_search)])
def test_related_tables(spark, sf01, odd, name, job):
    assert assert_same(job(spark, sf01), sf01, search_sql(name)) > 0
    assert_same(job(spark, odd), odd, search_sql(name))


@pytest.mark.parametrize("block_size", [7, 8192])
def test_top_k_over_blocks_equals_brute_force(spark, block_size):
    rng = np.random.default_rng(5)
    x = rng.integers(-2, 3, (60, 6)).astype(float)
    x[20:45] = x[3]  # copies, more than fit into a block
    q = np.vstack([x[:10], rng.normal(size=(15, 6))])
    ids = rng.permutation(60)
    members = spark.createDataFrame([(int(i), f"t{i}", v.tolist(), 0) for i, v in zip(ids, x)], "vector_id long, table_name string, vec array<float>, list_id int")
    queries = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(q)], "request_id long, qvec array<double>, list_id int")
    found = vectors.top_k(queries, ["request_id"], members, 5, block_size)
    distance = np.linalg.norm(q[:, None] - x, axis=2)
    want = {(i, rank + 1, int(ids[j]), f"t{ids[j]}") for i in range(len(q)) for rank, j in enumerate(np.lexsort((ids, distance[i].round(9)))[:5])}
    assert {(r.request_id, r["rank"], r.vector_id, r.table_name) for r in found.collect()} == want


def arrow_vectors(x):
    return pa.chunked_array([pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float32()))])


def test_tiles_give_the_nearest_of_the_whole_block(monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 7)
    x = np.random.default_rng(6).integers(-1, 2, (60, 4)).astype(np.float32)
    order = np.random.default_rng(7).permutation(60)
    found = vectors.nearest_by_tiles(arrow_vectors(x[:20]), arrow_vectors(x), pa.array(order), 5)
    for part, want in zip(found, vectors.nearest_members(x[:20].astype(float), x[order].astype(float), 5)):
        assert part.tolist() == want.tolist()


def test_a_block_is_never_widened_as_a_whole():
    x = np.random.default_rng(8).normal(size=(16384, 768)).astype(np.float32)
    queries, members, order = arrow_vectors(x[:50]), arrow_vectors(x), pa.array(np.arange(len(x)))
    tracemalloc.start()
    vectors.nearest_by_tiles(queries, members, order, 8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < x.nbytes  # in double precision the members alone take twice as much


def test_text_search_compares_each_text_once(spark, odd, tmp_path, monkeypatch):
    asked = []
    top_k = search.top_k
    monkeypatch.setattr(search, "top_k", lambda queries, *rest: asked.append(queries.count()) or top_k(queries, *rest))
    index = search.CatalogIndex(spark, str(tmp_path), search.hashed(64), "one")
    index.refresh(catalog._win(spark, odd))
    entities = spark.createDataFrame([(i, f"order {i % 2}") for i in range(20)], "request_id long, entity string")
    assert index.search(entities, k=2).count() == 40 and asked == [2]


def test_expansion_searches_once(spark, sf01):
    for job in (search.run_related_tables_search, search.run_sibling_expand):
        plan = job(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
        assert "CoGroup" not in plan and "MapInPandas" not in plan and "pythonUDF" not in plan


def test_ivf_training_is_a_kmeans_fixed_point(spark, sf01):
    _, vectors = search._queries_and_corpus(spark, sf01)
    c, members = search.ivf_index(vectors, nlist=8)
    rows = members.select("vector_id", "vec", "list_id", "distance").collect()
    x = np.array([r.vec for r in rows], dtype=np.float64)
    lists = np.array([r.list_id for r in rows])
    assert set(lists) == set(range(len(c)))
    for i in range(len(c)):
        mean = x[lists == i].mean(axis=0)
        assert np.linalg.norm(mean - c[i]) <= 1e-4 * max(np.linalg.norm(mean), 1e-12)
    d = np.linalg.norm(x[:, None, :] - c[None, :, :], axis=2)
    own = d[np.arange(len(x)), lists]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-4) + 1e-9)
    assert np.allclose(own, [r.distance for r in rows], rtol=1e-5)


def test_ivf_search_probing_all_lists_is_exact(spark, sf01):
    q, vectors = search._queries_and_corpus(spark, sf01)
    c, members = search.ivf_index(vectors, nlist=6)
    approx = search.ivf_top_k(q, c, members, k=8, nprobe=6)
    assert_same(approx, sf01, search_sql("vector_top_k"))


def test_ivf_search_recall(spark, sf01):
    exact = {}
    for r in search.run_vector_top_k_exact(spark, sf01).collect():
        exact.setdefault((r.request_id, r.entity), set()).add(r.vector_id)
    got = {}
    for r in search.run_ivf_search(spark, sf01).collect():
        got.setdefault((r.request_id, r.entity), []).append(r)
    recall = np.mean([len(exact[k] & {r.vector_id for r in got.get(k, [])}) / len(exact[k]) for k in exact])
    assert recall >= 0.9
    for rows in got.values():
        d = [r.distance for r in sorted(rows, key=lambda r: r.rank)]
        assert d == sorted(d)


def test_training_job_writes_index(spark, sf01):
    out = search.run_ivf_list_training(spark, sf01)
    _, n = duck_rows(sf01, "SELECT count(*) FROM meta_vector")
    assert out.count() == n[0][0]


def test_text_embedding_with_supplied_model(spark, sf01):
    rows = search.run_text_embedding(spark, sf01, dim=32).collect()
    assert rows and all(len(r.embedding) == 32 for r in rows)
    assert all(abs(np.linalg.norm(r.embedding) - 1) < 1e-5 for r in rows)

    def stub():
        return lambda texts: np.ones((len(texts), 4))

    from strata.plans.catalog import _win, cards

    stubbed = search.embed_text(cards(_win(spark, sf01)), "card", stub).collect()
    assert all(r.embedding == [1.0, 1.0, 1.0, 1.0] for r in stubbed)


def test_index_refresh_replaces_vectors(spark, sf01):
    first = search.run_catalog_index_refresh(spark, sf01, dim=64, nlist=4)
    n = first.count()
    again = search.run_catalog_index_refresh(spark, sf01, dim=64, nlist=4)
    assert again.count() == n
    _, tabs = duck_rows(sf01, "SELECT count(DISTINCT table_name) FROM meta_table WHERE columns IS NOT NULL")
    assert n == tabs[0][0]


def test_group_siblings_brute_force(spark, sf01):
    from strata.plans.catalog import _win
    from strata.plans.sql import catalog as catalog_sql

    q, vectors = search._queries_and_corpus(spark, sf01)
    hit_rows = search.hits(search.exact_top_k(q, vectors))
    got = {(r.request_id, r.table_name, r.via) for r in search.expand(hit_rows, _win(spark, sf01), False, by="group").collect()}
    _, tabs = duck_rows(sf01, "SELECT table_name, upper(trim(layer)), \"group\" FROM (" + catalog_sql("catalog_winning_files") + ")")
    gid = {t: (g.rsplit("-", 1)[1] if g and "-" in g else None) for t, _, g in tabs}
    layer = {t: lay for t, lay, _ in tabs}
    hits = {(r.request_id, r.table_name) for r in hit_rows.collect()}
    want = {(req, t, "hit") for req, t in hits}
    for req, t in hits:
        if layer.get(t) == "ODS" and gid.get(t) is not None:
            for other, g in gid.items():
                if g == gid[t] and (req, other) not in hits:
                    want.add((req, other, "sibling"))
    assert got == want


def test_lineage_over_all_hops(spark, sf01):
    from strata.plans.catalog import _win
    from strata.plans.sql import catalog as catalog_sql

    q, vectors = search._queries_and_corpus(spark, sf01)
    hit_rows = search.hits(search.exact_top_k(q, vectors))
    win = _win(spark, sf01)
    one = {tuple(r) for r in search.expand(hit_rows, win, True).collect()}
    every = {tuple(r) for r in search.expand(hit_rows, win, True, lineage_hops=None).collect()}
    _, tabs = duck_rows(sf01, "SELECT table_name, upper(trim(layer)) FROM (" + catalog_sql("catalog_winning_files") + ")")
    layer = dict(tabs)
    _, closure = duck_rows(sf01, catalog_sql("lineage_closure"))
    hits = {(r.request_id, r.table_name) for r in hit_rows.collect()}
    extra = {(req, up) for req, t in hits if layer.get(t) in ("DWD", "DWM", "DWS", "ADS")
             for src, up, _ in closure if src == t and layer.get(up) == "ODS"}
    taken = {(req, t) for req, t, via in one if via != "lineage"}
    want = {x for x in one if x[2] != "lineage"} | {(req, t, "lineage") for req, t in extra if (req, t) not in taken}
    assert every == want
    assert {x for x in one if x[2] == "lineage"} <= every


def test_text_search_distances_equal_brute_force(spark, odd):
    found = search.run_catalog_text_search(spark, odd).collect()
    vectors = {r.table_name: np.array(r.embedding) for r in catalog.run_card_hash_embedding(spark, odd).collect()}
    requests = {(r.request_id, r.entity) for r in read_table(spark, odd, "search_request").collect()}
    texts = spark.createDataFrame([(e,) for e in sorted({e for _, e in requests})], "entity string").selectExpr("entity", "entity AS t")
    queries = {r.entity: np.array(r.embedding) for r in catalog.hash_embedding(texts, key="entity", text="t").collect()}
    got = {}
    for r in found:
        got.setdefault((r.request_id, r.entity), {})[r.rank] = r
    assert set(got) == requests
    for (_, entity), hits in got.items():
        distances = sorted(np.linalg.norm(v - queries[entity]) for v in vectors.values())[:8]
        assert np.allclose([hits[i + 1].distance for i in range(8)], distances, atol=1e-5)
        assert all(abs(np.linalg.norm(vectors[h.table_name] - queries[entity]) - h.distance) < 1e-5 for h in hits.values())


def test_search_trains_only_when_vectors_changed(spark, odd, monkeypatch):
    search.run_ivf_search(spark, odd)
    monkeypatch.setattr(search, "ivf_index", None)
    assert search.run_ivf_search(spark, odd).count() > 0


def test_probed_lists_travel_in_bounded_groups(spark, sf01):
    q, vectors = search._queries_and_corpus(spark, sf01)
    c, members = search.ivf_index(vectors, nlist=6)
    plan = search.ivf_top_k(q, c, members, nprobe=2)._jdf.queryExecution().executedPlan().toString()
    assert "query_block" in plan and "member_block" in plan and "ArrowEvalPython" not in plan
