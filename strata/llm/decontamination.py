"""Benchmark decontamination: short test items found inside long documents.

An item is contained in a document if the document holds at least a given share
of the item's distinct word shingles.  The search goes in two steps.

*MinHash containment search.*  Of every item and every hash function the shingle
with the smallest hash is an even draw from the item's shingles, so the share of
drawn shingles that a document holds estimates the containment, however long the
document is.  Items are partitioned by their number of shingles, and larger items
get more hash functions; of the smallest items all shingles are taken.  Only
documents that hold enough of the drawn shingles are candidates.

*Exact verification.*  For the candidates the distinct shingles of the item that
the document holds are counted.

Words are runs of letters and digits in lower case.  Defined results for odd
input: an item with fewer words than a shingle is one shingle of all its words,
found where a document consists of the same words; texts without words, null
texts and empty tables match nothing; repeated items are reported by each id;
repeated document rows are reported once; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored

WORDS = 5
SHARE = 0.8
FEW = 16  # items with fewer shingles are searched with all of them


def shingles_of(text: Column, words: int) -> Column:
    """Hashes of the distinct shingles of a text, null for a text without words.

    The word list is bound to a lambda variable, so it is split once per text even
    where the optimiser moves this expression into a filter.
    """
    split = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)

    def hashed(w: Column) -> Column:
        rolling = F.transform(F.sequence(F.lit(0), F.size(w) - words), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(words)]))
        whole = F.when(F.size(w) > 0, F.array(F.xxhash64(F.concat_ws(" ", w))))
        return F.array_distinct(F.when(F.size(w) >= words, rolling).otherwise(whole))

    return F.transform(F.array(split), hashed)[0]


def sketches(items: DataFrame, share: float) -> DataFrame:
    """``item_id, draws, needed, hash, weight``: shingles drawn from each item by minimum hash.

    ``items`` has ``item_id`` and its distinct ``shingles``.  The partition of an
    item is the power of two below its number of shingles; it sets the number of
    hash functions, 16 or 32.  ``needed`` lies so far below ``share`` of the draws that
    a contained item is missed with a chance below one in ten million.  Items with
    fewer than 16 shingles are drawn whole, and none of them is missed.
    """
    small = F.size("shingles") < FEW
    draws = F.when(small, F.size("shingles")).when(F.size("shingles") < 2 * FEW, FEW).otherwise(2 * FEW)
    drawn = F.transform(
        F.sequence(F.lit(1), F.col("draws")),
        lambda seed: F.array_min(F.transform("shingles", lambda h: F.struct(F.xxhash64(seed, h).alias("order"), h.alias("hash"))))["hash"],
    )
    taken = F.when(small, F.col("shingles")).otherwise(drawn)
    # just under the share, as a product of decimals may come out a little above a whole number
    needed = F.when(small, F.ceil(F.col("draws") * share * 0.999)).otherwise(F.floor(F.col("draws") * share * 0.25))
    rows = items.withColumn("draws", draws).select("item_id", "draws", F.greatest(F.lit(1), needed).alias("needed"), F.explode(taken).alias("hash"))
    return rows.groupBy("item_id", "draws", "needed", "hash").agg(F.count("*").alias("weight"))


def contained_items(docs: DataFrame, benchmark: DataFrame, words: int = WORDS, share: float = SHARE) -> DataFrame:
    """``doc_id, item_id, n_shared, n_shingles, containment`` of every item found in a document."""
    items = stored(benchmark.select("item_id", shingles_of(F.col("text"), words).alias("shingles"))).where("shingles is not null")
    drawn = stored(sketches(items, share))
    own = docs.select("doc_id", "text").where("text is not null")

    # stored tables have a known size: Spark broadcasts them below its limit and shuffles beyond it
    held = own.select("doc_id", F.explode_outer(shingles_of(F.col("text"), words)).alias("hash")).join(drawn, "hash")
    candidates = stored(
        held.select("doc_id", "item_id", "hash", "weight", "needed").distinct()
        .groupBy("doc_id", "item_id", "needed").agg(F.sum("weight").alias("found"))
        .where("found >= needed").select("doc_id", "item_id")
    )
    asked = stored(candidates.select("doc_id").distinct())
    item_hashes = stored(items.select("item_id", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("hash")))
    searched = own.join(asked, own["doc_id"].eqNullSafe(asked["doc_id"]), "left_semi")
    shared = (
        searched.select("doc_id", F.explode_outer(shingles_of(F.col("text"), words)).alias("hash"))
        .join(item_hashes, "hash")
        .groupBy("doc_id", "item_id", "n_shingles").agg(F.countDistinct("hash").alias("n_shared"))
    )
    return shared.withColumn("containment", F.col("n_shared") / F.col("n_shingles")).where(F.col("containment") >= share).select(
        "doc_id", "item_id", "n_shared", F.col("n_shingles").cast("bigint").alias("n_shingles"), "containment"
    )


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame, words: int = WORDS, share: float = SHARE) -> DataFrame:
    """The rows of ``docs`` that contain no item of ``benchmark``.

    A document is known by two hashes of its text, as ids may be missing or repeated.
    """
    key = F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    found = contained_items(docs.select(key.alias("doc_id"), "text"), benchmark, words, share)
    found = stored(found.select(F.col("doc_id.a").alias("__a"), F.col("doc_id.b").alias("__b")).distinct())
    return docs.join(found, (key["a"] == found["__a"]) & (key["b"] == found["__b"]), "left_anti")
