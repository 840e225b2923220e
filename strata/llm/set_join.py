"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

The join treats sets by their size.  All shingles have one common order, rare ones
first, so two similar sets must agree early in it:

* A small set is listed under every pair of its first shingles.  Sets that meet
  have two rare shingles in common.
* A large set is listed under each of its first shingles, and the lists are scanned.

The order comes from counts over all documents.  Every shingle belongs to one of a fixed
number of counters, so the counts take the same memory whatever the table, and a
shingle looks at most more frequent than it is.  Order and boundary only save work: any
order and any boundary give the same links.

Equal sets are merged first.  Of each list one member is compared with all others,
then only sets that are not known to belong together yet.  The place of a shingle in a
set bounds what the set can share with others of its list, if it is the first one that
they share; members that are too large or too small for all others leave the list.  So
a large group of near copies is not compared pair by pair.  A pair is first tested by
parity maps, one bit for a few shingles: sets differ in at least as many shingles as
their maps differ in bits.  The shingles themselves are counted for the rest.

Defined results for odd input: words are split at ASCII white space after
lower-casing A-Z; a text with fewer words than a shingle is one shingle; a text that
is null or without words has an empty set, is linked with nothing and is a class of
its own; a class consisting of rows without an id has a null one; repeated rows are
members of one class; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.tables import stored

COUNTER_BITS = 22  # leading bits of a shingle that name its counter
PIECE = 1 << 14  # counters that are added up together
LARGEST_SMALL = 20  # shingles; such sets have few rare ones to choose from, and few pairs
SHORT = 4  # longs of the parity map that tests the pairs of a list
SETS = "doc_id bigint, place bigint, n bigint, key binary, loose bigint, short array<bigint>, map array<bigint>, signs array<bigint>"


class Order(NamedTuple):
    """A common order of shingles: rare ones by hash, then frequent ones by their counts."""

    count: np.ndarray  # documents for each counter, 0 for those that hold no more than most others
    boundary: int = LARGEST_SMALL  # the largest set that counts as small

    def arrange(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shingles in order, and the count of each (0: rare)."""
        count = self.count[counters(shingles)]
        order = np.argsort(count, kind="stable")
        return shingles[order], count[order]


def counters(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ x >> np.uint64(32)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Hashes of the distinct shingles of a text, ascending."""
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, dtype=np.uint64)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(w) for w in words], dtype=np.uint64)
    n = min(width, len(words))
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        total = mix(total + hashes[k : len(hashes) - n + 1 + k])
    return np.unique(total)


def first_places(n: int, percent: int, common: int) -> int:
    """How many shingles of a set hold the first ``common`` ones that it shares with any similar set."""
    return n - -(-percent * n // 100) + common


def parity_map(shingles: np.ndarray) -> np.ndarray:
    """Parities of the shingles at two to four bits each; halves of a map add up to the next smaller one."""
    bits = max(64 * SHORT, 1 << int(2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def signatures(ordered: np.ndarray, percent: int, boundary: int) -> np.ndarray:
    """What a set is listed under."""
    n = len(ordered)
    found = []
    if n <= boundary:
        first = ordered[: first_places(n, percent, 2)]
        i, j = np.triu_indices(len(first), 1)
        found.append(mix(mix(np.minimum(first[i], first[j])) + np.maximum(first[i], first[j])))
    if 100 * n > percent * boundary:  # may be similar to a large set
        found.append(ordered[: first_places(n, percent, 1)])
    return np.concatenate(found)


def learn_order(docs: DataFrame, width: int) -> Order:
    """Count the shingles of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, dtype=np.uint32)
        for batch in batches:
            for text in batch.column("text"):
                total[counters(shingle_set(text.as_py(), width))] += 1
        for k, piece in enumerate(total.reshape(-1, PIECE)):
            if piece.any():  # bytes of equal rank side by side, as most of the higher ones are zero
                ranks = piece.view(np.uint8).reshape(-1, 4).T.tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([ranks], pa.binary())], ["piece", "ranks"])

    def add(parts: pa.Table) -> pa.Table:
        total = np.zeros(PIECE, dtype=np.uint32)
        for ranks in parts["ranks"]:
            total += np.frombuffer(ranks.as_py(), dtype=np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()
        return pa.table({"piece": parts["piece"][:1], "total": pa.array([total.tobytes()], pa.binary())})

    pieces = docs.select("text").mapInArrow(count, "piece bigint, ranks binary").groupBy("piece").applyInArrow(add, "piece bigint, total binary")
    total = np.zeros(((1 << COUNTER_BITS) // PIECE, PIECE), dtype=np.uint32)
    for r in pieces.collect():  # a fixed number of counters
        total[r.piece] = np.frombuffer(r.total, dtype=np.uint32)
    usual = float(np.median(total))
    return Order(np.where(total > usual + 4 * usual**0.5 + 2, total, 0).ravel().astype(np.uint32))


def list_array(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).view(np.int64)))


def described(docs: DataFrame, order: Order, width: int, percent: int) -> DataFrame:
    """One row for each document: its set's size, key, maps and signatures."""
    shared = docs.sparkSession.sparkContext.broadcast(order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            n, keys, loose, short, maps, signs = [], [], [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                ordered, count = order.arrange(shingles)
                bits = parity_map(shingles)
                n.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                loose.append(1000 * int((count == 0).sum()) // max(1, len(shingles)))
                short.append(np.bitwise_xor.reduce(bits.reshape(-1, SHORT), axis=0))
                maps.append(bits)
                signs.append(signatures(ordered, percent, order.boundary) if len(shingles) else shingles)
            columns = [pa.array(n), pa.array(keys, pa.binary()), pa.array(loose), *map(list_array, (short, maps, signs))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("place"), *columns], names)

    names = [c.split()[0] for c in SETS.split(", ")]
    return docs.select("doc_id", F.xxhash64("text").alias("place"), "text").mapInArrow(run, SETS)


def may_be_similar(differing: Column, percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can be similar although they differ in ``differing`` shingles or more."""
    a, b = F.col("a.n"), F.col("b.n")
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & ((100 + percent) * differing <= (100 - percent) * (a + b))


def largest_partner(left: Column, percent: int) -> Column:
    """The size of the largest set that may be similar to a set of ``n`` shingles if they share only its last ``left`` ones."""
    return F.floor((100 + percent) * left / percent) - F.col("n")


def differing_bits(a: Column, b: Column) -> Column:
    """In how many bits two parity maps differ, after the larger one is folded to the smaller one's size."""

    def folded(x: Column, other: Column) -> Column:
        half = F.size(other)
        halves = F.zip_with(F.slice(x, 1, half), F.slice(x, half + 1, half), lambda u, v: u.bitwiseXOR(v))
        return F.when(F.size(x) > half, halves).otherwise(x)

    unlike = F.zip_with(folded(a, b), folded(b, a), lambda u, v: F.bit_count(u.bitwiseXOR(v)))
    return F.aggregate(unlike, F.lit(0), lambda s, x: s + x)


def similar(pairs: DataFrame, entries: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the stored pairs ``a, b`` of set ids whose sets are similar."""
    whole = entries.select("id", "n", "map")
    near = pairs.join(whole.alias("a"), F.col("a.id") == F.col("a")).join(whole.alias("b"), F.col("b.id") == F.col("b"))
    # maps of similar sets have equal sizes or one is twice the other
    close = F.when(may_be_similar(F.lit(0), percent), differing_bits(F.col("a.map"), F.col("b.map")))
    near = stored(near.where(may_be_similar(close, percent)).select("a", "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("id"), list_array([shingle_set(t.as_py(), width) for t in batch.column("text")])], ["id", "shingles"])

    # one row of the documents that hold a set stands for it; only these texts are read into sets again
    wanted = near.select(F.col("a").alias("id")).union(near.select("b")).distinct().join(entries.select("id", "doc_id", "place"), "id")
    texts = docs.select("doc_id", "text").alias("d").join(
        wanted.alias("w"), F.col("w.doc_id").eqNullSafe(F.col("d.doc_id")) & (F.col("w.place") == F.xxhash64("d.text"))
    )
    sets = stored(texts.select("id", "text").mapInArrow(run, "id bigint, shingles array<bigint>").dropDuplicates(["id"]))
    both = near.join(sets.withColumnsRenamed({"id": "a", "shingles": "x"}), "a").join(sets.withColumnsRenamed({"id": "b", "shingles": "y"}), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return stored(both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b"))


def similarity_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked if their sets of ``width``-word shingles share at least
    ``percent`` % of their union; ``component_id`` is the smallest ``doc_id`` that a
    document reaches by links.
    """
    order = learn_order(docs, width)
    sets = stored(described(docs, order, width, percent))
    one = F.first(F.struct("doc_id", "place", "n", "loose", "short", "map", "signs")).alias("one")
    entries = sets.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("first_id"), one)
    entries = stored(entries.select(F.monotonically_increasing_id().alias("id"), "key", "first_id", "one.*"))

    listed = entries.select("id", "n", "loose", F.posexplode("signs").alias("at", "sign"))
    listed = listed.withColumn("reach", largest_partner(F.when(F.col("n") > order.boundary, F.col("n") - F.col("at")).otherwise(F.col("n")), percent))
    # of two similar sets the smaller one reaches sets of its own size, so a list needs such a member
    able = F.col("reach") >= F.col("n")
    # the middle of a group of near copies has the fewest shingles of its own
    middle = F.min(F.when(able, F.struct("loose", "id"))).alias("middle")
    shared = listed.groupBy("sign").agg(F.count("*").alias("members"), middle, F.min(F.when(able, F.col("n"))).alias("least"))
    shared = stored(shared.where("members > 1 and least is not null").select("sign", F.col("middle.id").alias("middle"), "least"))
    lists = stored(listed.join(shared, "sign").where("reach >= least").select("sign", "id", "n", "reach", "middle"))
    pairs = stored(lists.where("id <> middle").select(F.col("middle").alias("a"), F.col("id").alias("b")).distinct())
    links = similar(pairs, entries, docs, width, percent)

    roots = connected_components(links)
    placed = stored(lists.join(roots, F.col("id") == F.col("node"), "left").select(*lists.columns, F.coalesce("root", "id").alias("root")))
    # lists whose members all belong together are done, and so are pairs of members that both belong to the middle
    main = F.max(F.when(F.col("id") == F.col("middle"), F.col("root"))).alias("main")
    mixed = placed.groupBy("sign").agg(F.min("root").alias("first"), F.max("root").alias("last"), main).where("first <> last")
    rest = placed.join(mixed.select("sign", "main"), "sign").select("sign", "id", "n", "reach", "root", (F.col("root") != F.col("main")).alias("aside"))
    rest = stored(rest.join(entries.select("id", "short"), "id"))  # only here, as most entries have left by now
    once = ~F.col("b.aside") | (F.col("a.id") < F.col("b.id"))
    apart = (F.col("a.sign") == F.col("b.sign")) & (F.col("a.root") != F.col("b.root")) & once
    apart &= (F.col("a.n") <= F.col("b.reach")) & (F.col("b.n") <= F.col("a.reach"))
    unlike = sum((F.bit_count(F.col("a.short")[k].bitwiseXOR(F.col("b.short")[k])) for k in range(SHORT)), F.lit(0))
    others = rest.where("aside").alias("a").join(rest.alias("b"), apart & may_be_similar(unlike, percent))
    others = stored(others.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct())
    links = stored(links.union(similar(others, entries, docs, width, percent)))

    classes = entries.join(connected_components(links), F.col("id") == F.col("node"), "left")
    classes = stored(classes.select("key", "first_id", F.coalesce("root", "id").alias("root")))
    least = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(classes.join(least, "root").select("key", "component_id"))
    own = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return sets.join(named, "key", "left").select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))
