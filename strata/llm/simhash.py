"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint has 64 bits; a bit is 1 if it is set in more than half of the
hashes of the document's word shingles.  Two documents are linked when their
fingerprints differ in at most ``max_bits`` bits.

Equal fingerprints are merged first, so a group of copies counts as one entry.
The distinct fingerprints are cut into tiles of at most about a thousand, all
with the same number of ones in the lower and in the upper half.  Two numbers
that differ in ``d`` bits differ by at most ``d`` in their counts of ones, so
only tiles within the radius are compared, each pair of tiles in one go with
NumPy's exclusive-or and bit count.  A pair of tiles reports a spanning forest
of its links, never the links themselves, and connected components join them.

Defined results for odd input: words are split at ASCII white space after
lower-casing A-Z; a text with fewer words than a shingle is hashed whole; a text
without words, like a null text, has fingerprint zero and is linked like any
other; repeated rows are members of one group; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.tables import stored

TILE = 1024


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """SimHash of one text as an unsigned 64-bit number."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = min(shingle, len(words))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[i:j], seed) for i, j in zip(starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist())])
    table = np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(table), 1 << 16):  # bounds the memory that a very long text takes
        ones += np.unpackbits(table[at : at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > len(table)).tobytes(), "big")


def fingerprint_of(text: Column, shingle: int) -> Column:
    """The fingerprint's bits in a signed long."""

    @F.pandas_udf("bigint")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return prints(text)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row."""
    return docs.select("doc_id", fingerprint_of(F.col("text"), shingle).alias("fingerprint"))


def forest(a: np.ndarray, b: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what the links between two tiles connect."""
    near = np.bitwise_count(a[:, None] ^ b[None, :]) <= max_bits
    if not near.any():
        return a[:0], a[:0]
    i, j = np.nonzero(near)
    nodes, ends = np.unique(np.concatenate((a[i], b[j])), return_inverse=True)
    i, j = ends[: len(i)], ends[len(i) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == label).all():
            linked = label != np.arange(len(nodes))
            return nodes[linked], nodes[label[linked]]
        label = new


def link_fingerprints(distinct: DataFrame, max_bits: int, tile: int = TILE) -> DataFrame:
    """Edges ``a, b`` between distinct fingerprints that keep exactly the components of all links."""
    low, high = F.expr("bit_count(fingerprint & 4294967295L)"), F.expr("bit_count(shiftrightunsigned(fingerprint, 32))")
    cells = distinct.select("fingerprint", low.alias("low"), high.alias("high"))
    # at most 33 x 33 cells, whatever the number of documents
    sizes = cells.groupBy("low", "high").agg(F.ceil(F.count("*") / tile).alias("tiles"))
    sizes = stored(sizes)
    tiles = (
        cells.join(F.broadcast(sizes), ["low", "high"])
        .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")))
        .groupBy("low", "high", "tile")
        .agg(F.collect_list("fingerprint").alias("own"))
    )
    tiles = stored(tiles)
    steps = [
        (dl, dh) for dl in range(-max_bits, max_bits + 1) for dh in range(-max_bits, max_bits + 1)
        if abs(dl) + abs(dh) <= max_bits and (dl, dh) >= (0, 0)
    ]
    near = F.explode(F.array(*[F.struct(F.lit(l).alias("dl"), F.lit(h).alias("dh")) for l, h in steps]))
    asked = (
        tiles.withColumn("step", near)
        .select(
            (F.col("low") + F.col("step.dl")).alias("low"), (F.col("high") + F.col("step.dh")).alias("high"),
            F.when(F.expr("step.dl = 0 and step.dh = 0"), F.col("tile")).otherwise(0).alias("from_tile"), F.col("own").alias("other"),
        )
        .join(F.broadcast(sizes), ["low", "high"])
        .withColumn("tile", F.explode(F.sequence("from_tile", F.col("tiles") - 1)))
    )
    pairs = asked.join(tiles, ["low", "high", "tile"]).select("other", "own")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                a, b = (batch.column(c)[k].values.to_numpy(zero_copy_only=False).view(np.uint64) for c in (0, 1))
                x, y = forest(a, b, max_bits)
                if len(x):
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)), pa.array(y.view(np.int64))], ["a", "b"])

    return pairs.mapInArrow(run, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """Every document with its fingerprint and the smallest ``doc_id`` of its group.

    Returns ``doc_id, fingerprint, component_id``, one row for each row of ``docs``.
    """
    prints = stored(fingerprints(docs, shingle))
    return prints.join(group_ids(prints, max_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def group_ids(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint, root, component_id`` for every distinct fingerprint of stored ``prints``."""
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = connected_components(link_fingerprints(distinct, max_bits))
    rooted = stored(
        distinct.join(links, distinct["fingerprint"] == links["node"], "left")
        .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return stored(rooted.join(least, "root").select("fingerprint", "root", "component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the row with the smallest ``doc_id`` stays.

    Rows without an id come after all others; of equal ids one row stays, chosen by its content.
    """
    # two hashes of the whole row stand for it, so that no text is stored again
    columns = [F.col(f"`{c}`") for c in docs.columns]
    key = [F.xxhash64(*columns).alias("__key"), F.xxhash64(F.lit(1), *columns).alias("__check")]
    prints = stored(docs.select("doc_id", *key, fingerprint_of(F.col("text"), shingle).alias("fingerprint")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "__key", "__check")).alias("first")
    chosen = stored(
        prints.groupBy("fingerprint").agg(first)
        .join(group_ids(prints, max_bits), "fingerprint")
        .groupBy("root").agg(F.min("first").alias("first"))
        .select("first.__key", "first.__check")
    )
    same_row = Window.partitionBy("__key", "__check").orderBy("__key")
    return (
        docs.select("*", *key).join(chosen, ["__key", "__check"])
        .withColumn("__place", F.row_number().over(same_row)).where("__place = 1")
        .select(*columns)
    )
