"""Vector search over catalog embeddings.

* ``assign_lists``: nearest-centroid assignment of vectors, vectorised with
  NumPy inside ``mapInPandas``; the centroids (at most ``nlist`` rows, a
  proven bound) travel as a broadcast variable.
* ``train_ivf``: k-means (Lloyd) iterations run as Spark jobs until a fixed
  point: each centroid is the mean of its members and each vector sits in a
  nearest list.  Means are computed with Spark's ``Summarizer`` (a
  map-side-combined aggregate); empty lists are re-seeded from the vectors
  farthest from their centroid.
* ``nearest_lists``: the lists that an approximate search probes for each query.
* ``top_k``: ranks the members of each list by exact Euclidean distance for the
  queries that probe it.  Queries and members of a list are cut into blocks, and
  every pair of blocks is one group, so memory depends on the block size alone.
  A group keeps its vectors as they were stored and widens one tile of them at a time.
  Within a tile a matrix product bounds all distances, and only members that may be
  among the nearest are measured exactly.  An exact search is one list with all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from strata.config import ensure_checkpoint_dir

# Largest number of queries, and of members, that one group of the search compares.
BLOCK_SIZE = 8192
# Queries, and members, of a group that are held in double precision at a time.
TILE = 2048
# Queries of a tile whose distances are held at a time, and pairs measured at a time.
STEP = 512
PAIRS = 1024


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d2 = (
        (vectors * vectors).sum(axis=1)[:, None]
        - 2.0 * vectors @ centroids.T
        + (centroids * centroids).sum(axis=1)[None, :]
    )
    idx = d2.argmin(axis=1)
    diff = vectors - centroids[idx]
    return idx, np.sqrt((diff * diff).sum(axis=1))


def assign_lists(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Append ``list_id`` and ``distance`` (to the nearest centroid) to rows carrying ``vec``."""
    spark = vectors.sparkSession
    bc = spark.sparkContext.broadcast(np.asarray(centroids, dtype=np.float64))
    schema = StructType(list(vectors.schema.fields) + [
        StructField("list_id", IntegerType()), StructField("distance", DoubleType())
    ])

    def run(batches):
        c = bc.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["vec"].to_numpy()).astype(np.float64)
            idx, dist = _nearest(x, c)
            yield pdf.assign(list_id=idx.astype("int32"), distance=dist)

    return vectors.mapInPandas(run, schema)


def initial_centroids(vectors: DataFrame, nlist: int) -> np.ndarray:
    """``nlist`` distinct vectors chosen by hash, a deterministic, bounded start."""
    picked = vectors.select("vec").distinct().orderBy(F.xxhash64("vec")).limit(nlist).collect()
    return np.array([r[0] for r in picked], dtype=np.float64)


def ml_seed(vectors: DataFrame, k: int, max_iter: int = 20) -> np.ndarray:
    """Starting centroids from Spark ML's k-means (k-means|| init, iterations inside the JVM).

    Spark ML may return fewer than ``k`` centres; the rest are filled with
    distinct vectors chosen by hash.
    """
    from pyspark.ml.clustering import KMeans

    data = vectors.select(array_to_vector("vec").alias("features"))
    model = KMeans(k=k, maxIter=max_iter, seed=7, tol=0.0).fit(data)
    centres = [np.array(c, dtype=np.float64) for c in model.clusterCenters()]
    if len(centres) < k:
        extra = initial_centroids(vectors, k)
        have = {tuple(c) for c in centres}
        centres += [e for e in extra if tuple(e) not in have][: k - len(centres)]
    return np.array(centres[:k])


def _means(assigned: DataFrame) -> dict[int, tuple[np.ndarray, int]]:
    agg = assigned.groupBy("list_id").agg(
        vector_to_array(Summarizer.mean(array_to_vector("vec"))).alias("m"), F.count(F.lit(1)).alias("n")
    )
    return {r.list_id: (np.array(r.m, dtype=np.float64), r.n) for r in agg.collect()}


def train_ivf(vectors: DataFrame, nlist: int = 128, max_iter: int = 300, tol: float = 1e-9,
              seed_centroids: np.ndarray | None = None) -> tuple[np.ndarray, DataFrame]:
    """k-means to a fixed point; returns centroids and (id, vec, list_id, distance).

    ``nlist`` is capped by the number of distinct vectors.  The loop keeps the
    previous assignment materialised so each round reads it once.
    """
    base = vectors.cache()
    distinct = base.select("vec").distinct().count()
    k = max(1, min(nlist, distinct))
    if seed_centroids is not None:
        c = seed_centroids
    elif k == distinct:
        c = initial_centroids(base, k)
    else:
        c = ml_seed(base, k)
    assigned = None
    for _ in range(max_iter):
        assigned = assign_lists(base, c).cache()
        means = _means(assigned)
        empty = [i for i in range(k) if i not in means]
        new = np.array([means[i][0] if i in means else c[i] for i in range(k)])
        if empty:
            far = assigned.orderBy(F.col("distance").desc(), F.col("id")).limit(len(empty)).collect()
            for i, r in zip(empty, far):
                new[i] = np.array(r.vec, dtype=np.float64)
        shift = float(np.max(np.linalg.norm(new - c, axis=1) / np.maximum(np.linalg.norm(new, axis=1), 1e-12)))
        if not empty and shift <= tol:
            break
        assigned.unpersist()
        c = new
    base.unpersist()
    return c, assigned


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column as rows in double precision."""
    return np.asarray(pc.list_flatten(column), dtype=np.float64).reshape(len(column), -1)


def nearest_lists(queries: DataFrame, centroids: np.ndarray, nprobe: int) -> DataFrame:
    """Every query once for each of the ``nprobe`` lists whose centroids are nearest, with its ``list_id``."""
    bc = queries.sparkSession.sparkContext.broadcast(np.asarray(centroids, dtype=np.float64))
    schema = StructType([*queries.schema.fields, StructField("list_id", IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = bc.value
        for batch in batches:
            if not batch.num_rows:
                continue
            # the query's own length is the same for all lists
            lists = np.argsort((c * c).sum(axis=1) - 2.0 * _matrix(batch.column("qvec")) @ c.T, axis=1, kind="stable")[:, :nprobe]
            rows = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), lists.shape[1])))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(lists.ravel().astype(np.int32))], schema.names)

    return queries.mapInArrow(run, schema)


def closest(i: np.ndarray, j: np.ndarray, distance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` pairs of least distance for each ``i``; ties go to the smaller ``j``."""
    order = np.lexsort((j, distance, i))
    i, j, distance = i[order], j[order], distance[order]
    best = np.arange(len(i)) - np.searchsorted(i, i) < k
    return i[best], j[best], distance[best]


def nearest_members(q: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``q``, their ``k`` nearest rows of ``x`` and the distances; ties go to the earlier row of ``x``."""
    copy = pd.Series([row.tobytes() for row in x])
    first = np.flatnonzero(copy.groupby(copy, sort=False).cumcount() < k)  # later copies of a vector are never needed
    x = x[first]
    qq, xx = (q * q).sum(axis=1), (x * x).sum(axis=1)
    slack = 1e-11 * (qq + np.where(np.isfinite(xx), xx, 0.0).max())  # far above the rounding error of the product
    found = []
    for start in range(0, len(q), STEP):
        part = q[start : start + STEP]
        square = qq[start : start + STEP, None] + xx - 2.0 * part @ x.T
        square[np.isnan(square)] = np.inf
        last = min(k, len(x)) - 1
        reach = np.partition(square, last, axis=1)[:, last] + 2.0 * slack[start : start + STEP]
        reach[np.isnan(reach)] = np.inf
        i, j = np.nonzero(square <= reach[:, None])
        distance = np.empty(len(i))
        for at in range(0, len(i), PAIRS):
            d = part[i[at : at + PAIRS]] - x[j[at : at + PAIRS]]
            distance[at : at + PAIRS] = np.sqrt(np.einsum("ij,ij->i", d, d))
        i, j, distance = closest(i, j, distance, k)
        found.append((i + start, first[j], distance))
    rows, members, distances = (np.concatenate(parts) for parts in zip(*found))
    return rows, members, distances


def nearest_by_tiles(queries: pa.ChunkedArray, vectors: pa.ChunkedArray, order: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``nearest_members`` of two columns, the second one taken in ``order``, without widening either as a whole."""
    found = []
    for start in range(0, len(queries), TILE):
        q = _matrix(queries.slice(start, TILE))
        parts = []
        for at in range(0, len(order), TILE):
            i, j, distance = nearest_members(q, _matrix(vectors.take(order.slice(at, TILE))), k)
            parts.append((i + start, j + at, distance))
        found.append(closest(*(np.concatenate(part) for part in zip(*parts)), k))
    rows, members, distances = (np.concatenate(parts) for parts in zip(*found))
    return rows, members, distances


def top_k(queries: DataFrame, key: list[str], members: DataFrame, k: int, block_size: int = BLOCK_SIZE) -> DataFrame:
    """The ``k`` nearest members of each query's lists by distance, ties by vector id.

    ``queries`` has the ``key`` columns, ``qvec`` and ``list_id``, with one row for
    each list to search; ``members`` has ``vector_id, table_name, vec, list_id``.
    """
    ensure_checkpoint_dir(queries.sparkSession)
    # stored row numbers deal the rows of a list evenly to its blocks, also if ids repeat
    number = F.xxhash64(F.monotonically_increasing_id()).alias("number")
    queries = queries.select(*key, "qvec", "list_id", number).checkpoint()
    members = members.select("vector_id", "table_name", "vec", "list_id", number).checkpoint()

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("list_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_size)).cast("int").alias(name))

    # one row for each list
    sizes = F.broadcast(blocks(queries, "query_blocks").join(blocks(members, "member_blocks"), "list_id"))
    every = {side: F.explode(F.sequence(F.lit(0), F.col(f"{side}_blocks") - 1)) for side in ("query", "member")}
    own = {side: F.pmod("number", F.col(f"{side}_blocks")).cast("int") for side in ("query", "member")}
    asked = queries.join(sizes, "list_id").select(*key, "qvec", "list_id", own["query"].alias("query_block"), every["member"].alias("member_block"))
    offered = members.join(sizes, "list_id").select("vector_id", "table_name", "vec", "list_id", every["query"].alias("query_block"), own["member"].alias("member_block"))
    schema = StructType([*queries.select(*key).schema.fields, *members.select("vector_id", "table_name").schema.fields, StructField("distance", DoubleType())])

    def compare(some: pa.Table, others: pa.Table) -> pa.Table:
        if not some.num_rows or not others.num_rows:
            return pa.table({f.name: pa.array([], to_arrow_type(f.dataType)) for f in schema.fields})
        by_id = pc.sort_indices(others.select(["vector_id"]), sort_keys=[("vector_id", "ascending")], null_placement="at_start")
        i, j, distance = nearest_by_tiles(some["qvec"], others["vec"], by_id, k)
        names = others.select(["vector_id", "table_name"]).take(by_id.take(pa.array(j)))
        return pa.table([*some.select(key).take(pa.array(i)).columns, *names.columns, pa.array(distance)], names=schema.names)

    cell = ["list_id", "query_block", "member_block"]
    found = asked.groupBy(*cell).cogroup(offered.groupBy(*cell)).applyInArrow(compare, schema)
    nearest = Window.partitionBy(*key).orderBy("distance", "vector_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
