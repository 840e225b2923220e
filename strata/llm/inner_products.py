"""Exact search for the largest inner products between integer vectors.

Vectors are turned into a basis found by singular value decomposition, in which
the first coordinates carry most of every product, and cut into blocks by
descending length.  The longest block gives every query a first list of hits,
and with it a score that later candidates have to reach.  The score divided by the
query's own length is the least length that a candidate needs.  Queries are packed
by that length, and a block of candidates travels only to those queries that its
longest vector can satisfy.  There a task skips single queries by the same rule, sums the products of the leading coordinates, and by the
Cauchy-Schwarz inequality adds at most the product of the remaining lengths.
Only pairs whose bound reaches the required score get their exact integer
product, so the result is exact.

Defined results for odd input: a vector that is null, or holds a null or a
non-finite component, takes no part, and neither does an empty one; vectors of
different widths are searched apart, each width by itself; rows that share an id count as the same vector when a query's own row is left
out; an empty table gives no rows; ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import stored

BLOCK = 1024
LEADING = 24
HITS = "query_id bigint, vec_id bigint, score bigint"


def integer_vectors(vectors: DataFrame, scale: float = 256.0) -> DataFrame:
    """``vec_id, vector, norm``: every component x as floor(scale * x)."""
    usable = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    rows = vectors.where(F.col("embedding").isNotNull() & usable).select("vec_id", scaled.alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    return rows.withColumn("norm", F.sqrt(square))


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the whole table, from the sum of its outer products."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = batch.column("vector").values.to_numpy(zero_copy_only=False).reshape(-1, width).astype(float)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(width)), pa.array(total.tolist())], ["i", "row"])

    parts = vectors.select("vector").mapInArrow(products, "i bigint, row array<double>")
    sums = parts.groupBy("i").agg(F.array(*[F.sum(F.col("row")[k]) for k in range(width)]).alias("row")).orderBy("i")
    gram = np.array([r.row for r in sums.collect()])  # width x width numbers
    return np.linalg.eigh(gram)[1][:, ::-1]


def packed(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*columns))).alias("rows")


def unpack(column: pa.Array, k: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    rows = column[k].values
    return rows.field("vec_id").to_numpy(), rows.field("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, block: int = BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest products of every query row with all other rows."""
    rows = stored(integer_vectors(vectors, scale))
    found = rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    for r in rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("width")).count().orderBy("width").collect():
        found = found.unionByName(top_of_width(rows.where(F.size("vector") == r.width), r.width, r["count"], is_query, k, block))
    return found


def banded(rows: DataFrame, value: str, cuts: list[float], block: int) -> DataFrame:
    """``rows`` with the ``band`` of their value between the ``cuts``, and a ``part`` of about ``block`` rows in it.

    Equal values fall into one band whatever their number, so bands are split by id as well.
    """
    placed = rows.withColumn("band", above(F.col(value), cuts))
    split = placed.groupBy("band").agg(F.ceil(F.count("*") / block).alias("parts"))
    return placed.join(F.broadcast(split), "band").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))


def above(value: Column, cuts: list[float]) -> Column:
    """How many of the ``cuts`` lie at or below ``value``."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= value)) if cuts else F.lit(0)


def quantiles(rows: DataFrame, value: str, count: int, block: int) -> list[float]:
    """Bounds that cut ``count`` rows into about equal parts of ``block`` rows."""
    parts = -(-count // block)
    return sorted(set(rows.approxQuantile(value, [i / parts for i in range(1, parts)], 0.2 / parts))) if parts > 1 else []


def top_of_width(rows: DataFrame, width: int, count: int, is_query: Column, k: int, block: int) -> DataFrame:
    """``top_products`` for ``count`` integer vectors of one width."""
    basis = rotation(rows, width)
    lead = min(LEADING, width)

    # blocks of about equal size by length; the last band holds the longest vectors
    cuts = quantiles(rows, "norm", count, block)
    placed = banded(rows, "norm", cuts, block)
    candidates = stored(placed.groupBy("band", "part").agg(packed("vec_id", "vector"), F.max("norm").alias("longest")))
    questions = rows.where(is_query)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                ids, x = unpack(batch.column("rows"), n, width)
                query_ids, q = unpack(batch.column("queries"), n, width)
                need = batch.column("queries")[n].values.field("need").to_numpy(zero_copy_only=False)
                yield hits(query_ids, q, need, ids, x)

    def hits(query_ids, q, need, ids, x) -> pa.RecordBatch:
        qf, xf = q.astype(float), x.astype(float)
        slack = 1e-9 * np.linalg.norm(qf, axis=1) * max(1.0, np.linalg.norm(xf, axis=1).max()) + 1e-6
        able = np.linalg.norm(qf, axis=1) * np.linalg.norm(xf, axis=1).max() + slack >= need
        query_ids, q, qf, need, slack = query_ids[able], q[able], qf[able], need[able], slack[able]
        qr, xr = qf @ basis, xf @ basis
        rest = np.linalg.norm(qr[:, lead:], axis=1)[:, None] * np.linalg.norm(xr[:, lead:], axis=1)
        bound = qr[:, :lead] @ xr[:, :lead].T + rest + slack[:, None]
        open_pairs = (bound >= need[:, None]) & (query_ids[:, None] != ids)
        out: list[np.ndarray] = []
        for i in np.flatnonzero(open_pairs.any(axis=1)):
            at = np.flatnonzero(open_pairs[i])
            scores = x[at] @ q[i]
            top = best(ids[at], scores, k)
            out.append(np.column_stack((np.full(len(top), query_ids[i]), ids[at][top], scores[top])))
        table = np.concatenate(out) if out else np.empty((0, 3), dtype=np.int64)
        return pa.RecordBatch.from_arrays([pa.array(table[:, c]) for c in range(3)], ["query_id", "vec_id", "score"])

    def ranked(found: DataFrame) -> DataFrame:
        """The k best of each query; Spark cuts each task's rows to k per query before the shuffle."""
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    longest = candidates.select(F.max(F.struct("band", "part")).alias("at")).first().at
    is_first = (F.col("band") == longest.band) & (F.col("part") == longest.part)
    asked_rows = questions.count()
    parts = -(-asked_rows // block) or 1
    unknown = questions.withColumn("need", F.lit(float("-inf"))).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    asked = unknown.groupBy("part").agg(packed("vec_id", "vector", "need").alias("queries"))
    first_block = candidates.where(is_first).select("rows", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    first = stored(first_block.join(asked, "part").drop("part").mapInArrow(search, HITS))

    required = ranked(first).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("need"))
    known = questions.join(required, "vec_id", "left").fillna(float("-inf"), ["need"])
    # a little less than needed, as both lengths are rounded
    reach = F.when((F.col("need") > 0) & (F.col("norm") > 0), F.col("need") / F.col("norm") * (1 - 1e-9) - 1e-6).otherwise(0.0)
    known = stored(known.withColumn("reach", reach))
    steps = quantiles(known, "reach", asked_rows, block)
    queries = banded(known, "reach", steps, block).groupBy(F.col("band").alias("query_band"), "part").agg(packed("vec_id", "vector", "need").alias("queries"))
    # a candidate block is of use to the bands that begin at or below its greatest length
    bands = F.explode(F.sequence(F.lit(0), above(F.col("longest"), steps))).alias("query_band")
    later = candidates.where(~is_first).select("rows", bands).join(stored(queries.drop("part")), "query_band").drop("query_band")
    found = first.unionByName(later.mapInArrow(search, HITS))
    return ranked(found).select("query_id", "rank", "vec_id", "score")
