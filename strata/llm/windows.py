"""Windows that occur more than once in a corpus, found in shards.

A text is a row of units (words or bytes), and a window is a fixed number of
consecutive units of one text.  Comparing every window with every other one needs
them in one place; this module brings equal windows together without one row per
window.

The hashes of all short runs of units inside a window are compared, and the
smallest is the window's anchor.  Equal windows have equal anchors, and
neighbouring windows mostly share theirs, so a text falls into segments of
windows with one anchor.  Segments travel instead of windows:

1. Segments whose anchor occurs once in the corpus hold no repeat and are dropped.
   Of the others, those with equal content are merged and counted.
2. Their content is fetched once from one of the texts that hold it
   and sent to the shard of its anchor.  A shard decides which windows repeat, by
   a method that the caller gives.
3. The repeated stretches go back to all texts that hold the segment.

The number of shards follows the amount of content, so a shard keeps its size.  An
anchor inside a very frequent phrase can have more content than a shard takes.  The
windows of such an anchor are told apart by their second-smallest run as well, and
where that is not enough, each travels by two hashes of its whole content.

A text is known by a 128-bit hash of its bytes, and a segment by its anchor and the
hash of its content, so different texts and segments stay apart at any corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored

LONGEST_RUN = 4096  # windows in a segment; periodic texts would give endless ones
ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


class Units(NamedTuple):
    """How a text becomes units: a function from text bytes to an array, and the lengths involved."""

    split: Callable[[bytes], np.ndarray]
    window: int
    anchor: int  # units in an anchor, a power of two
    shard: int  # units of content in one shard


def anchors(units: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``anchor`` units, and the smallest of them within each window."""
    h = (units.astype(np.uint64) + np.uint64(1)) * np.uint64(ODD[0])
    h ^= h >> np.uint64(29)
    size, turn = 1, 1
    while size < anchor:
        h = h[:-size] * np.uint64(ODD[turn % 5]) + h[size:]
        h ^= h >> np.uint64(31)
        size, turn = 2 * size, turn + 1
    h = h * np.uint64(ODD[4])
    h ^= h >> np.uint64(32)
    return h, smallest(h, window - anchor + 1)


def smallest(h: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    covered, least = 1, h
    while 2 * covered <= width:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    return np.minimum(least[: len(least) - (width - covered)], least[width - covered :])


def segments(units: np.ndarray, u: Units) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor and number of places of the anchor of each segment."""
    if len(units) < u.window:
        return (np.empty(0, np.int64),) * 4
    return in_segments(*anchors(units, u.window, u.anchor), u)


def in_segments(hashes: np.ndarray, least: np.ndarray, u: Units) -> tuple[np.ndarray, ...]:
    """The same for given hashes of runs and the one among them that stands for each window."""
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    runs = np.diff(np.append(first, len(least)))
    if runs.max() > LONGEST_RUN:
        first = np.concatenate([np.arange(a, a + n, LONGEST_RUN) for a, n in zip(first, runs)])
        runs = np.diff(np.append(first, len(least)))
    held = runs + u.window - u.anchor  # hashes in a segment
    begin = np.cumsum(held) - held
    same = hashes[np.arange(held.sum()) + np.repeat(first - begin, held)] == np.repeat(least[first], held)
    return first, runs, least[first].view(np.int64), np.add.reduceat(same, begin, dtype=np.int32)


def split_segments(units: np.ndarray, u: Units, crowded: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """What ``segments`` returns, for smaller parts of the segments whose anchor is in ``crowded[0]``.

    Their windows are parted by the second-smallest hash, which gives a new anchor.
    With ``crowded[1]``, only the parts whose new anchor is in it are returned, as
    single windows.
    """
    first, runs, least, places = segments(units, u)
    chosen = np.flatnonzero(np.isin(least, crowded[0]))
    parts = [(first[:0], runs[:0], least[:0], places[:0])]
    hashes = anchors(units, u.window, u.anchor)[0] if len(chosen) else None
    for a, n, anchor in zip(first[chosen], runs[chosen], least[chosen].view(np.uint64)):
        others = hashes[a : a + n + u.window - u.anchor]
        others = np.where(others == anchor, ~np.uint64(0), others)
        begin, size, second, seen = in_segments(others, smallest(others, u.window - u.anchor + 1), u)
        second = ((second.view(np.uint64) ^ anchor) * np.uint64(ODD[1]) + anchor).view(np.int64)
        if len(crowded) > 1:
            inner = np.isin(second, crowded[1])
            begin = np.flatnonzero(np.repeat(inner, size))
            second, size = np.repeat(second[inner], size[inner]), np.ones_like(begin)
            seen = np.ones(len(begin), dtype=np.int32)
        parts.append((begin + a, size, second, seen))
    return tuple(map(np.concatenate, zip(*parts)))


def text_key(text: bytes) -> bytes:
    """What stands for a text in joins."""
    return xxhash.xxh3_128_digest(text)


def compressed(docs: DataFrame) -> DataFrame:
    """``row, doc_id, text``: texts as compressed bytes with the key that stands for them in joins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch.column("text")]
            columns = [pa.array(map(text_key, texts), pa.binary()), batch.column("doc_id").cast(pa.int64()), pa.array(map(press, texts), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "text"])

    return docs.select("doc_id", "text").mapInArrow(run, "row binary, doc_id bigint, text binary")


def different_texts(docs: DataFrame) -> DataFrame:
    """``row, text`` as ``compressed`` gives them, with each text at most once from each partition.

    Copies leave before the shuffle, so a text that very many rows share doesn't fill one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3).compress
        seen: set[bytes] = set()
        for batch in batches:
            new = {}
            for t in batch.column("text"):
                text = (t.as_py() or "").encode()
                key = text_key(text)
                if key not in seen:
                    seen.add(key)
                    new[key] = press(text)
            yield pa.RecordBatch.from_arrays([pa.array(new.keys(), pa.binary()), pa.array(new.values(), pa.binary())], ["row", "text"])

    return docs.select("text").mapInArrow(run, "row binary, text binary")


def repeated_stretches(docs: DataFrame, u: Units, repeats: Callable[[list[np.ndarray], np.ndarray], list[np.ndarray]]) -> DataFrame:
    """``doc_id, text, cuts`` for every row of ``docs``: its compressed text and what repeats in it.

    ``cuts`` lists starts and ends of stretches of units, in turns, or is null.
    ``repeats`` gets the segments of a shard with their numbers of copies, and
    returns for each segment which of its windows occur more than once.
    """

    crowded: list[np.ndarray] = []  # anchors with too much content for a shard, and those of their parts

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[bytes] = []
            columns: list[list[np.ndarray]] = [[] for _ in range(5)]
            for value in batch.column("text"):
                text = (value.as_py() or "").encode()
                units = u.split(text)
                first, runs, least, places = split_segments(units, u, crowded) if crowded else segments(units, u)
                if not len(first):
                    continue
                raw, size = memoryview(units.tobytes()), units.itemsize
                ends = (first + runs + u.window - 1) * size
                digest = [xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip((first * size).tolist(), ends.tolist())]
                if len(crowded) > 1:  # single windows, whose second hash takes the place of the anchor
                    least = [xxhash.xxh3_64_intdigest(raw[a:b], seed=1) for a, b in zip((first * size).tolist(), ends.tolist())]
                    least = np.array(least, dtype=np.uint64).view(np.int64)
                digest = np.array(digest, dtype=np.uint64).view(np.int64)
                rows += [text_key(text)] * len(first)
                for column, x in zip(columns, (first.astype(np.int32), runs.astype(np.int32), least, digest, places)):
                    column.append(x)
            if rows:
                values = [pa.array(rows, pa.binary()), *(pa.array(np.concatenate(c)) for c in columns)]
                yield pa.RecordBatch.from_arrays(values, ["row", "first", "windows", "anchor", "digest", "places"])

    def candidates() -> DataFrame:
        pieces = stored(docs.select("text").mapInArrow(cut, "row binary, first int, windows int, anchor bigint, digest bigint, places int"))
        # Stored, so that the join below reads both sides straight from a shuffle and Spark can split a frequent anchor.
        shared = stored(pieces.groupBy("anchor").agg(F.sum("places").alias("n")).where("n > 1").select("anchor"))
        return stored(pieces.join(shared, "anchor", "left_semi"))

    def merged(held: DataFrame) -> DataFrame:
        # equal segments count as one entry with a number of copies
        entries = held.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.min(F.struct("row", "first", "windows")).alias("at"))
        return stored(entries.select("anchor", "digest", "copies", "at.*"))

    held = candidates()
    asked = merged(held)
    content_of = F.sum(F.col("windows") + u.window)
    single = None
    for _ in range(2):
        large = stored(asked.groupBy("anchor").agg(content_of.alias("n")).where(F.col("n") > u.shard).select("anchor"))
        # at most one anchor for each shard's worth of content
        crowded.append(np.array([r.anchor for r in large.collect()], dtype=np.int64))
        if not len(crowded[-1]):
            break
        finer = candidates()
        held = held.join(F.broadcast(large), "anchor", "left_anti").unionByName(finer)
        asked = asked.join(F.broadcast(large), "anchor", "left_anti")
        if len(crowded) == 1:
            asked = asked.unionByName(merged(finer))
        else:  # a window that travelled by its whole content needs no comparison: it repeats if it has copies
            single = merged(finer).where("copies > 1").select("anchor", "digest", F.array(F.lit(0), F.lit(u.window)).alias("cuts"))
    amount = asked.agg(content_of).first()[0] or 0
    # one anchor may fill a shard, so the others are kept small enough to go beside it
    shards = -(-4 * amount // u.shard) or 1
    texts = compressed(docs)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for k in range(batch.num_rows):
                units = u.split(expand(batch.column("text")[k].as_py()))
                wanted = batch.column("wanted")[k].values
                first, runs = (wanted.field(c).to_numpy() for c in ("first", "windows"))
                content = [units[a : a + n + u.window - 1].tobytes() for a, n in zip(first, runs)]
                yield pa.RecordBatch.from_arrays(
                    [*(wanted.field(c) for c in ("anchor", "digest", "copies")), pa.array(content, pa.binary())], ["anchor", "digest", "copies", "content"]
                )

    wanted = asked.groupBy("row").agg(F.collect_list(F.struct("anchor", "digest", "copies", "first", "windows")).alias("wanted"))
    one_text = different_texts(docs).join(wanted, "row").dropDuplicates(["row"]).select("text", "wanted")
    content = one_text.mapInArrow(fetch, "anchor bigint, digest bigint, copies bigint, content binary")
    kind = u.split(b"").dtype

    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        found = repeats([np.frombuffer(c, dtype=kind) for c in rows["content"]], rows["copies"].to_numpy())
        cuts = [stretches(np.flatnonzero(f), u.window) for f in found]
        out = pd.DataFrame({"anchor": rows["anchor"], "digest": rows["digest"], "cuts": cuts})
        return out[[len(c) > 0 for c in cuts]]

    decided = content.groupBy(F.pmod("anchor", F.lit(shards)).alias("shard")).applyInPandas(decide, "anchor bigint, digest bigint, cuts array<int>")
    decided = stored(decided.unionByName(single) if single is not None else decided)
    placed = held.join(decided, ["anchor", "digest"]).select("row", F.transform("cuts", lambda c: c + F.col("first")).alias("cuts")).distinct()
    by_text = stored(placed.groupBy("row").agg(F.flatten(F.collect_list("cuts")).alias("cuts")))
    return texts.join(by_text, "row", "left").select("doc_id", "text", "cuts")


def stretches(starts: np.ndarray, window: int) -> list[int]:
    """Starts and ends, in turns, of the units that windows at the sorted ``starts`` cover."""
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > window)
    firsts, lasts = starts[np.concatenate(([0], gap + 1))], starts[np.append(gap, len(starts) - 1)] + window
    return np.column_stack((firsts, lasts)).ravel().tolist()


def covered(cuts: list[int] | None, n: int) -> np.ndarray:
    """Which of ``n`` units lie in a stretch."""
    edges = np.zeros(n + 1, dtype=np.int64)
    if cuts:
        np.add.at(edges, cuts[::2], 1)
        np.add.at(edges, cuts[1::2], -1)
    return np.cumsum(edges[:-1]) > 0


def finish(found: DataFrame, one: Callable[[bytes, list[int] | None], tuple], schema: str) -> DataFrame:
    """Apply ``one`` to each text and its cuts; its values follow ``doc_id`` in ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = [one(expand(t.as_py()), c.as_py()) for t, c in zip(batch.column("text"), batch.column("cuts"))]
            names = [x.split()[0] for x in schema.split(", ")][1:]
            values = [pa.array(v) for v in zip(*rows)] or [pa.nulls(0)] * len(names)
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *values], ["doc_id", *names])

    return found.mapInArrow(run, schema)
