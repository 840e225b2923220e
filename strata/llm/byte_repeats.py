"""Removal of repeated byte strings, found by a depth-limited radix sort per shard.

The suffixes of a shard are ordered only as far as the threshold: the first pass
groups them by their first five bytes, and each further pass splits the groups
by the next digit, which is the group that the following bytes already have.  A
pass doubles the depth, and a suffix that is alone in its group leaves the sort.
The groups that are left at the threshold are exactly the repeated strings.

Defined results for odd input: a null text counts as empty; texts shorter than
the threshold keep all bytes; repeated rows repeat each other; an empty table
gives no rows; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from strata.llm import windows

PLACES = 22  # bits that number the bytes of a shard; a pass sorts digits and places as one 64-bit value


def split_bytes(text: bytes) -> np.ndarray:
    return np.frombuffer(text, dtype=np.uint8)


def repeated_windows(contents: list[np.ndarray], copies: np.ndarray, window: int) -> list[np.ndarray]:
    """For each segment, which of its windows have a second place in the shard; ``window`` is 5 or more."""
    sizes = np.array([len(c) for c in contents])
    starts = np.concatenate(([0], np.cumsum(sizes)))[:-1]
    text = np.concatenate([*contents, np.zeros(5, np.uint8)])
    n = len(text) - 5
    room = np.repeat(starts + sizes, sizes) - np.arange(n)  # bytes up to the end of the segment
    weight = np.repeat(copies, sizes)
    group = np.full(n, -1, dtype=np.int64)  # -1: alone, or too near to the end of its segment

    def split(at: np.ndarray, digits: np.ndarray) -> None:
        """Give the suffixes ``at`` new groups by their ``digits``; those alone leave."""
        if len(text) >> PLACES or int(digits.max()) >> (64 - PLACES):  # one very large segment
            order = np.argsort(digits)
            ordered = digits[order]
        else:
            packed = np.sort(digits.astype(np.uint64) << np.uint64(PLACES) | np.arange(len(at), dtype=np.uint64))
            order = (packed & np.uint64((1 << PLACES) - 1)).astype(np.int64)
            ordered = packed >> np.uint64(PLACES)
        number = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
        many = np.bincount(number, weights=weight[at[order]]) > 1
        name = np.where(many, np.cumsum(many) - 1, -1)
        group[at[order]] = name[number]

    digits = np.zeros(n, dtype=np.int64)
    for k in range(5):
        digits = digits << 8 | text[k : n + k]
    at = np.flatnonzero(room >= 5)
    if len(at):
        split(at, digits[at])
    depth = 5
    while depth < window:
        step = min(depth, window - depth)  # the last digit overlaps the known part
        at = np.flatnonzero((group >= 0) & (room >= depth + step))
        at = at[group[at + step] >= 0]
        digits = group[at] * (int(group.max(initial=0)) + 1) + group[at + step]
        group[:] = -1
        if not len(at):
            break
        split(at, digits)
        depth += step
    return [group[s : s + k - window + 1] >= 0 for s, k in zip(starts, sizes)]


def remove_repeated_bytes(docs: DataFrame, window: int = 400) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: texts without bytes in a string that also starts elsewhere."""
    units = windows.Units(split_bytes, window, 16, 3_000_000)
    found = windows.repeated_stretches(docs, units, lambda contents, copies: repeated_windows(contents, copies, window))

    def kept(text: bytes, cuts: list[int] | None) -> tuple:
        if not cuts:
            return len(text), 0, 0, text
        gone = windows.covered(cuts, len(text))
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        return len(text), int(gone.sum()), spans, split_bytes(text)[~gone].tobytes()

    return windows.finish(found, kept, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
