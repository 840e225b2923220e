"""Search over the catalog's vectors: exact and approximate nearest tables,
related-table expansion, embeddings and the index refresh.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructType

from strata.config import ensure_checkpoint_dir, warehouse_for
from strata.operators.vectors import nearest_lists, top_k, train_ivf
from strata.functions.catalog_text import group_id
from strata.plans.audits import lineage_closure
from strata.plans.catalog import DEFAULT_DIM, _win, cards, hash_embedding, winning_files
from strata.plans.living_catalog import CatalogStore
from strata.sources.tables import read_table, table_path
from strata.storage import files
from strata.storage.state import StateSet

KEY = ["request_id", "entity"]
DEFAULT_K = 8
DEFAULT_NLIST = 128
DEFAULT_NPROBE = 10
# Layers whose hits bring in their raw source table.
DERIVED_LAYERS = ("DWD", "DWM", "DWS", "ADS")
RESULT_COLUMNS = ["request_id", "entity", "rank", "vector_id", "table_name", "distance"]


def corpus(meta_vector: DataFrame) -> DataFrame:
    return meta_vector.select(
        F.col("id").alias("vector_id"),
        F.get_json_object("metadata_json", "$.table_name").alias("table_name"),
        F.col("embedding").alias("vec"),
    )


def search_queries(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("embedding").isNotNull()).dropDuplicates(KEY).select(
        *KEY, F.col("embedding").alias("qvec")
    )


def _result(df: DataFrame) -> DataFrame:
    return df.select(*KEY, F.col("rank").cast("int").alias("rank"), "vector_id", "table_name",
                     F.col("distance").cast("double").alias("distance"))


def in_one_list(rows: DataFrame) -> DataFrame:
    """For exact searches: all rows as one list."""
    return rows.withColumn("list_id", F.lit(0))


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Exact k nearest vectors per query (ties by vector id): a search of one list with all vectors."""
    return _result(top_k(in_one_list(queries), KEY, in_one_list(vectors), k))


def ivf_index(vectors: DataFrame, nlist: int = DEFAULT_NLIST) -> tuple[np.ndarray, DataFrame]:
    """Inverted lists: k-means centroids and every vector's list."""
    c, assigned = train_ivf(vectors.withColumnRenamed("vector_id", "id"), nlist)
    members = assigned.withColumnRenamed("id", "vector_id")
    return c, members


def ivf_top_k(queries: DataFrame, centroids: np.ndarray, members: DataFrame, k: int = DEFAULT_K,
              nprobe: int = DEFAULT_NPROBE) -> DataFrame:
    """Approximate k nearest: exact distances within the ``nprobe`` closest lists."""
    return _result(top_k(nearest_lists(queries, centroids, nprobe), KEY, members, k))


CENTROID_SCHEMA = "list_id int, centroid array<double>"
LIST_SCHEMA = "vector_id bigint, table_name string, vec array<float>, list_id int, distance double"


def ivf_store(spark: SparkSession, warehouse: str) -> StateSet:
    return StateSet(spark, f"{warehouse}/index/ivf")


def write_index(spark: SparkSession, warehouse: str, centroids: np.ndarray, members: DataFrame, about: dict | None = None) -> None:
    """Replace the stored index, centroids and lists, as one change."""
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(centroids)]
    # Files hold contiguous ranges of lists, sorted, so Parquet statistics on list_id prune a probe's reads.
    lists = members.select("vector_id", "table_name", "vec", "list_id", "distance")
    lists = lists.repartitionByRange("list_id", "vector_id").sortWithinPartitions("list_id", "vector_id")
    ivf_store(spark, warehouse).commit({"centroids": spark.createDataFrame(rows, CENTROID_SCHEMA), "lists": lists}, about)


def read_index(spark: SparkSession, warehouse: str) -> tuple[np.ndarray, DataFrame]:
    """Centroids (at most ``nlist`` rows) and lists of the stored index."""
    store = ivf_store(spark, warehouse)
    centroids = store.read("centroids", StructType.fromDDL(CENTROID_SCHEMA)).orderBy("list_id").collect()
    return np.array([r.centroid for r in centroids]), store.read("lists", StructType.fromDDL(LIST_SCHEMA))


def hits(top: DataFrame) -> DataFrame:
    return top.select("request_id", "table_name").where(F.col("table_name").isNotNull()).distinct()


def stored_hits(top: DataFrame) -> DataFrame:
    """``hits``, searched once and stored, because an expansion reads them several times."""
    return hits(top).checkpoint()


def sibling_prefix(name) -> F.Column:
    """First four '_' parts of a raw-layer hit (all parts if fewer); NULL unless it qualifies."""
    parts = F.split(name, "_")
    ok = (name.startswith("ods_") | name.startswith("src_")) & (F.size(parts) >= 3)
    return F.when(ok, F.array_join(F.slice(parts, 1, 4), "_"))


def group_siblings(hit_rows: DataFrame, win: DataFrame) -> DataFrame:
    """Catalog tables of the same business group (id after the last '-') as each raw-layer hit."""
    groups = win.select("table_name", F.upper(F.trim("layer")).alias("layer"),
                        group_id(F.col("group")).alias("gid")).where(F.col("gid").isNotNull())
    raw_hits = hit_rows.join(groups.where(F.col("layer") == "ODS"), "table_name").select("request_id", "gid").distinct()
    return raw_hits.join(groups.select("table_name", "gid"), "gid").select("request_id", "table_name")


def expand(hit_rows: DataFrame, win: DataFrame, with_lineage: bool, by: str = "prefix",
           lineage_hops: int = 1) -> DataFrame:
    """Hits plus same-database siblings (and raw sources of derived hits), first reason wins.

    Siblings are found with an equi-join on all but the last part of the
    prefix (every name starting with the prefix shares those parts exactly)
    and a prefix check on the rest.  With ``by="group"`` siblings are the
    tables of a raw-layer hit's business group instead.  ``lineage_hops``
    above 1 adds every raw-layer table upstream of a derived hit within that
    many hops of base and join edges (``None``: all upstream sources).
    """
    if by == "group":
        sib = group_siblings(hit_rows, win).select("request_id", "table_name", F.lit(2).alias("prio"))
        return _resolve(hit_rows, sib, win, with_lineage, lineage_hops)
    names = win.select(
        "table_name",
        F.substring_index("table_name", "_", 2).alias("k2"),
        F.substring_index("table_name", "_", 3).alias("k3"),
    )
    pref = hit_rows.select("request_id", sibling_prefix(F.col("table_name")).alias("prefix")).where(
        F.col("prefix").isNotNull()
    ).distinct().withColumn("parts", F.size(F.split("prefix", "_")))
    sib = None
    # A name starting with a prefix of n parts shares its first n - 1 parts exactly: join on them.
    for parts, key in ((3, "k2"), (4, "k3")):
        p = pref.where(F.col("parts") == parts).withColumn(key, F.substring_index("prefix", "_", parts - 1))
        found = p.join(names.select("table_name", key), key).where(F.col("table_name").startswith(F.col("prefix")))
        found = found.select("request_id", "table_name", F.lit(2).alias("prio"))
        sib = found if sib is None else sib.unionByName(found)
    return _resolve(hit_rows, sib, win, with_lineage, lineage_hops)


def _resolve(hit_rows: DataFrame, sib: DataFrame, win: DataFrame, with_lineage: bool,
             lineage_hops: int | None = 1) -> DataFrame:
    """Hits, siblings and (optionally) raw sources of derived hits; the first reason wins."""
    cands = hit_rows.select("request_id", "table_name", F.lit(1).alias("prio")).unionByName(sib)
    if with_lineage:
        layers = win.select("table_name", F.upper(F.trim("layer")).alias("layer"), "base_table")
        derived = hit_rows.join(layers, "table_name").where(F.col("layer").isin(*DERIVED_LAYERS))
        ods = layers.where(F.col("layer") == "ODS").select(F.col("table_name").alias("base_table"))
        if lineage_hops == 1:
            lin = derived.join(ods, "base_table").select("request_id", F.col("base_table").alias("table_name"),
                                                         F.lit(3).alias("prio"))
        else:
            ups = lineage_closure(win, lineage_hops).select("table_name", F.col("upstream").alias("base_table"))
            lin = derived.select("request_id", "table_name").join(ups, "table_name").join(ods, "base_table").select(
                "request_id", F.col("base_table").alias("table_name"), F.lit(3).alias("prio"))
        cands = cands.unionByName(lin)
    best = cands.groupBy("request_id", "table_name").agg(F.min("prio").alias("prio"))
    via = F.when(F.col("prio") == 1, "hit").when(F.col("prio") == 2, "sibling").otherwise("lineage")
    return best.select("request_id", "table_name", via.alias("via"))


# ---- embeddings -------------------------------------------------------------------------

class CharNgramModel:
    """A small deterministic text model: signed hashed character trigrams, L2-normalised.

    It stands in for a hosted embedding model; any callable mapping a list of
    texts to an ``(n, dim)`` array can be passed instead.
    """

    def __init__(self, dim: int = DEFAULT_DIM, n: int = 3):
        self.dim, self.n = dim, n

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        import zlib

        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for row, text in enumerate(texts):
            t = f" {(text or '').lower()} "
            for i in range(max(len(t) - self.n + 1, 0)):
                h = zlib.crc32(t[i:i + self.n].encode("utf-8"))
                out[row, h % self.dim] += 1.0 if (h >> 16) & 1 else -1.0
            norm = np.linalg.norm(out[row])
            if norm > 0:
                out[row] /= norm
        return out


def embed_text(df: DataFrame, column: str, model_factory: Callable[[], Callable[[Sequence[str]], np.ndarray]],
               out: str = "embedding") -> DataFrame:
    """Add a vector per text using a caller-supplied model.

    The model is built once per task by ``model_factory`` and applied to
    Arrow batches of texts (an iterator Pandas UDF).
    """

    @F.pandas_udf(ArrayType(FloatType()))
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = model_factory()
        for texts in batches:
            vecs = model(texts.tolist())
            yield pd.Series([v.astype(np.float32).tolist() for v in vecs])

    return df.withColumn(out, embed(F.col(column)))


# ---- runnable jobs ---------------------------------------------------------------------

def _queries_and_corpus(spark, source_dir):
    return (search_queries(read_table(spark, source_dir, "search_request")),
            corpus(read_table(spark, source_dir, "meta_vector")))


def run_vector_top_k_exact(spark: SparkSession, source_dir: str, k: int = DEFAULT_K) -> DataFrame:
    q, vectors = _queries_and_corpus(spark, source_dir)
    return exact_top_k(q, vectors, k)


def refresh_ivf_index(spark: SparkSession, source_dir: str, nlist: int = DEFAULT_NLIST) -> str:
    """Train the stored lists if the stored vectors changed since; returns the warehouse of the index."""
    wh = warehouse_for(spark, source_dir)
    ensure_checkpoint_dir(spark, f"{wh}/_checkpoints")
    about = {"nlist": nlist, "vectors": files.fingerprint(spark, table_path(source_dir, "meta_vector"))}
    if ivf_store(spark, wh).about() != about:
        c, members = ivf_index(_queries_and_corpus(spark, source_dir)[1], nlist)
        write_index(spark, wh, c, members, about)
        members.unpersist()
    return wh


def run_ivf_list_training(spark: SparkSession, source_dir: str, nlist: int = DEFAULT_NLIST) -> DataFrame:
    """The stored inverted lists of the catalog vectors."""
    wh = refresh_ivf_index(spark, source_dir, nlist)
    return read_index(spark, wh)[1].select("vector_id", "list_id", "distance")


def run_ivf_search(spark: SparkSession, source_dir: str, k: int = DEFAULT_K, nprobe: int = DEFAULT_NPROBE,
                   nlist: int = DEFAULT_NLIST) -> DataFrame:
    """Approximate search in the stored lists; they are trained only when the vectors changed."""
    c, members = read_index(spark, refresh_ivf_index(spark, source_dir, nlist))
    return ivf_top_k(_queries_and_corpus(spark, source_dir)[0], c, members, k, nprobe)


def run_sibling_expand(spark: SparkSession, source_dir: str) -> DataFrame:
    q, vectors = _queries_and_corpus(spark, source_dir)
    return expand(stored_hits(exact_top_k(q, vectors, DEFAULT_K)), _win(spark, source_dir), with_lineage=False)


def run_related_tables_search(spark: SparkSession, source_dir: str) -> DataFrame:
    q, vectors = _queries_and_corpus(spark, source_dir)
    return expand(stored_hits(exact_top_k(q, vectors, DEFAULT_K)), _win(spark, source_dir), with_lineage=True)


def run_text_embedding(spark: SparkSession, source_dir: str, dim: int = DEFAULT_DIM) -> DataFrame:
    """Embed every catalog table's card with a text model (here the built-in n-gram model)."""
    return embed_text(cards(_win(spark, source_dir)), "card", lambda: CharNgramModel(dim))


# ---- the catalog's own index ----------------------------------------------------------

VECTOR_SCHEMA = "id bigint, table_name string, layer string, `group` string, text string, embedding array<float>"
Embedding = Callable[[DataFrame, str, str], DataFrame]


def hashed(dim: int = DEFAULT_DIM) -> Embedding:
    """The built-in text model: hashed tokens.  A model maps (rows, key column, text column) to (key, embedding)."""
    return lambda rows, key, text: hash_embedding(rows, dim, key, text)


def supplied(model_factory: Callable[[], Callable[[Sequence[str]], np.ndarray]]) -> Embedding:
    """A Python text model, built once in each task, in the form that the index takes."""
    return lambda rows, key, text: embed_text(rows.select(key, text), text, model_factory).select(key, "embedding")


class CatalogIndex:
    """One vector per catalog table, stored for later searches.

    A refresh replaces the index as a whole, but embeds only tables that are new or
    whose card changed; nothing is trained.  ``model`` names the text model, and
    another name embeds every table anew.
    """

    def __init__(self, spark: SparkSession, warehouse: str, embed: Embedding, model: str):
        self.store = StateSet(spark, f"{warehouse}/index/vectors")
        self.embed, self.model = embed, model

    def read(self) -> DataFrame:
        return self.store.read("records", StructType.fromDDL(VECTOR_SCHEMA))

    def refresh(self, win: DataFrame) -> DataFrame:
        """Index the catalog rows ``win`` and return the stored records."""
        wanted = cards(win).join(win.select("table_name", "layer", "group"), "table_name").withColumnRenamed("card", "text")
        known = self.read().select("table_name", "text", "embedding")
        if self.store.about().get("model") != self.model:
            known = known.where(F.lit(False))
        fresh = wanted.join(known, ["table_name", "text"], "left_anti")
        vectors = self.embed(fresh.select("table_name", "text"), "table_name", "text")
        vectors = vectors.unionByName(wanted.join(known, ["table_name", "text"]).select("table_name", "embedding"))
        records = wanted.join(vectors, "table_name").select(
            F.xxhash64("table_name").alias("id"), "table_name", "layer", "group", "text", F.col("embedding").cast("array<float>").alias("embedding")
        )
        self.store.commit({"records": records}, {"model": self.model})
        return self.read()

    def search(self, entities: DataFrame, k: int = DEFAULT_K) -> DataFrame:
        """The ``k`` tables nearest to each row of ``entities`` (``request_id, entity``) in the stored index."""
        texts = self.embed(entities.select("entity", F.col("entity").alias("key")).distinct(), "key", "entity")
        vectors = self.read().select(F.col("id").alias("vector_id"), "table_name", F.col("embedding").alias("vec"))
        # requests share many texts, and each text is searched once
        found = top_k(in_one_list(texts.select(F.col("key").alias("entity"), F.col("embedding").alias("qvec"))), ["entity"], in_one_list(vectors), k)
        return _result(entities.select(*KEY).distinct().join(found, "entity")).drop("vector_id")


def run_catalog_text_search(spark: SparkSession, source_dir: str, embed: Embedding | None = None, model: str = f"hashed {DEFAULT_DIM}",
                            k: int = DEFAULT_K, recorded: bool = False) -> DataFrame:
    """Index the catalog with the caller's text model and find the tables for every search entity.

    With ``recorded`` the index also holds the tables that jobs recorded in the stored catalog.
    """
    wh = warehouse_for(spark, source_dir)
    ensure_checkpoint_dir(spark, f"{wh}/_checkpoints")
    meta = read_table(spark, source_dir, "meta_table")
    index = CatalogIndex(spark, wh, embed or hashed(), model)
    index.refresh(CatalogStore(spark, wh).read(meta) if recorded else winning_files(meta))
    return index.search(read_table(spark, source_dir, "search_request"), k)


def run_catalog_index_refresh(spark: SparkSession, source_dir: str, dim: int = DEFAULT_DIM,
                              nlist: int = DEFAULT_NLIST) -> DataFrame:
    """Bring the vectors of all catalog tables up to date and part them into inverted lists."""
    wh = warehouse_for(spark, source_dir)
    ensure_checkpoint_dir(spark, f"{wh}/_checkpoints")
    stored = CatalogIndex(spark, wh, hashed(dim), f"hashed {dim}").refresh(_win(spark, source_dir))
    vectors = stored.select(F.col("id").alias("vector_id"), "table_name", F.col("embedding").alias("vec"))
    c, members = ivf_index(vectors, nlist)
    catalog_lists = f"{wh}/catalog_lists"
    write_index(spark, catalog_lists, c, members, {"nlist": nlist})
    members.unpersist()
    return read_index(spark, catalog_lists)[1].select("vector_id", "table_name", "list_id", "distance")
