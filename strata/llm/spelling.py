"""Groups of spelling variants: rare words that differ by one letter from a frequent one.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  The search follows PartEnum: a word's letters, each as often as it occurs,
form a binary vector, and near words have vectors that differ in at most two
places.  Letters are dealt to a fixed number of parts, so two words that are near
agree in all parts but two.  Each word is listed under every choice of the parts
that may be left, together with its first and its last three letters, of which one
edit leaves one end alone.  Words listed under the same signature are compared
letter by letter, so the result is exact.

A variant points to the most frequent word near it, if that is frequent enough, and
the pointers are followed to the last word.  Every step of a chain multiplies the
frequency, so chains are short.

Defined results for odd input: a text that is null or without letters gives no
words; a null ``doc_id`` counts as an empty one; repeated rows count each time; ties
go to the word that is first in code-point order; an empty table gives no rows;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"[A-Za-zÀ-ÿ]+"
PARTS = 5
END = 3  # letters at each end of a word; an edit of a word with twice as many leaves one end alone


def runs_of_letters(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: every run of letters of every text, A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"({LETTERS})"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def with_slips(runs: DataFrame, every: int) -> Column:
    """The word with one letter left out where the checksum of its place is a multiple of ``every``."""
    h = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "word").cast("binary"))
    at = (h % F.length("word")).cast("int")
    shorter = F.concat(F.substring("word", F.lit(1), at), F.substring(F.col("word"), at + 2, F.length("word")))
    return F.when(h % every == 0, shorter).otherwise(F.col("word"))


def word_counts(docs: DataFrame, least_length: int = 6, least_count: int = 5, slip_every: int | None = None) -> DataFrame:
    """``word, n`` of all words that are long and frequent enough."""
    runs = runs_of_letters(docs).where(F.length("word") >= least_length)
    word = with_slips(runs, slip_every) if slip_every else F.col("word")
    counts = runs.select(word.alias("word")).where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def signatures(words: DataFrame) -> DataFrame:
    """``signature, word, n``: each word under every choice of parts and each of its ends."""
    kept = [[p for p in range(PARTS) if p not in dropped] for dropped in combinations(range(PARTS), 2)]

    def mixed(x: np.ndarray) -> np.ndarray:
        x = x.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        x ^= x >> np.uint64(29)
        x *= np.uint64(0xC2B2AE3D27D4EB4F)
        return x ^ x >> np.uint64(32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            if not words:
                continue
            length = np.array([len(w) for w in words])
            letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
            owner, start = np.repeat(np.arange(len(words)), length), np.cumsum(length) - length
            # the sum of a part's hashed letters stands for the letters and their numbers
            parts = np.zeros((len(words), PARTS), dtype=np.uint64)
            np.add.at(parts, (owner, (letters % np.uint64(PARTS)).astype(np.int64)), mixed(letters))
            found = []
            for end, first in enumerate((start, start + length - END)):
                text = np.full(len(words), end, dtype=np.uint64)
                for k in range(END):
                    text = mixed(text + letters[first + k])
                found += [mixed(mixed(parts[:, k].sum(axis=1) + np.uint64(i)) + text) for i, k in enumerate(kept)]
            rows = np.tile(np.arange(len(words)), len(found))
            signature = pa.array(np.concatenate(found).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [signature, batch.column("word").take(pa.array(rows)), batch.column("n").take(pa.array(rows))], ["signature", "word", "n"]
            )

    return words.select("word", "n").mapInArrow(run, "signature bigint, word string, n bigint")


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every ordered pair of words at an edit distance of one.

    Words have at least ``2 * END`` letters.
    """
    listed = signatures(words)
    a, b = listed.alias("a"), listed.alias("b")
    close = (
        (F.col("a.signature") == F.col("b.signature")) & (F.col("a.word") < F.col("b.word"))
        & (F.abs(F.length("a.word") - F.length("b.word")) <= 1) & (F.levenshtein("a.word", "b.word", 1) == 1)
    )
    # a table of words is far smaller than their signatures, so Spark must not judge by it what fits into the driver
    pairs = a.join(b.hint("merge"), close).select(F.col("a.word"), F.col("a.n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))
    pairs = stored(pairs.distinct())
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for rows ``word, form``: the last word that the forms lead to."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(onward.hint("merge"), "root", "left")
        roots = stored(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Every row of ``words`` (``word, n``) with the word that it is a variant of.

    Returns ``word, form, root, n, n_near, form_n``.  ``form`` is the most frequent
    near word if it is at least ``times`` as frequent, else null; ``root`` is the end
    of the chain of forms, or the word itself; ``n_near`` counts the near words.
    """
    words = stored(words)
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), F.col("near").alias("near"))).alias("best")
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    enough = -F.col("best.minus") >= times * F.col("n")
    near = stored(near.select("word", "n_near", F.when(enough, F.struct(F.col("best.near").alias("form"), (-F.col("best.minus")).alias("form_n"))).alias("to")))
    roots = last_forms(near.where("to is not null").select("word", "to.form"))
    return words.join(near.hint("merge"), "word", "left").join(roots.hint("merge"), "word", "left").select(
        "word", "to.form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "to.form_n"
    )
