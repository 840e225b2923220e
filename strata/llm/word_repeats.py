"""Removal of repeated word windows, found with a compressed full-text index per shard.

A shard's segments are joined into one text of word numbers, with a separator
between them, and indexed: its Burrows-Wheeler transform is kept as a wavelet
matrix of packed bits, which counts a word in any prefix with a few bit counts.
Backward search extends a match to the left word by word.  All segments of the
shard are streamed against the index at once, and the length to which a match
grows while it still has a second place (its matching statistic) tells which
windows repeat.

Words are runs of characters other than ASCII white space, unchanged.  Defined
results for odd input: a null text has no words; texts shorter than a window keep
all words; repeated rows repeat each other; an empty table gives no rows; other
columns are ignored.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from strata.llm import windows


BITS_BELOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


def split_words(text: bytes) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    return np.array(list(map(digest, text.split())), dtype=np.uint64)


class FullTextIndex:
    """Counts places of word sequences up to ``depth`` words, by backward search."""

    def __init__(self, text: np.ndarray, weights: np.ndarray, depth: int):
        order = suffixes(text, depth)
        before = text[order - 1]
        self.size = len(text)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text))))  # where the suffixes of each word begin
        self.weight = np.concatenate(([0], np.cumsum(weights[order])))
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (before >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            sums = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.levels.append((bit, packed, sums, len(ones) - int(ones.sum())))
            before = np.concatenate((before[~ones], before[ones]))
        words = np.arange(len(self.first) - 1)
        self.shift = self.first[:-1] - self.rank(words, np.zeros_like(words))

    def rank(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``word`` stands before place ``at`` of the transform, counted from where its run begins."""
        for bit, packed, sums, zeros in self.levels:
            block = at >> 6
            ones = sums[block] + np.bitwise_count(packed[block] & BITS_BELOW[at & 63])
            at = np.where(word >> bit & 1, zeros + ones, at - ones)
        return at

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with ``word`` and go on with those from ``low`` to ``high``."""
        low, high = self.shift[word] + self.rank(word, np.stack((low, high)))
        return low, high


def suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes in the order of their first ``depth`` words or more, by doubling."""
    rank, known = text.astype(np.int64), 1
    while True:
        following = np.zeros(len(text), dtype=np.int64)
        following[: len(text) - known] = rank[known:] + 1
        key = rank * (len(text) + int(rank.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        steps = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        rank = np.empty_like(steps)
        rank[order] = steps
        known *= 2
        if known >= depth or steps[-1] == len(text) - 1:
            return order


def repeated_windows(contents: list[np.ndarray], copies: np.ndarray, window: int) -> list[np.ndarray]:
    """For each segment, which of its windows have a second place in the shard."""
    sizes = np.array([len(c) for c in contents])
    starts = np.concatenate(([0], np.cumsum(sizes + 1)))[:-1] + 1
    names, numbers = np.unique(np.concatenate(contents), return_inverse=True)
    text = np.zeros(int(sizes.sum()) + len(sizes) + 1, dtype=np.int64)  # 0 separates the segments
    inside = np.ones(len(text), dtype=bool)
    inside[np.append(starts - 1, len(text) - 1)] = False
    text[inside] = numbers + 1
    weights = np.ones(len(text), dtype=np.int64)
    weights[inside] = np.repeat(copies, sizes)
    index = FullTextIndex(text, weights, 2 * window)
    found = np.zeros(len(text), dtype=bool)

    # stretches of undecided windows, from `left` to `right`; a search starts at the end of the last or first one
    left, right = starts, starts + sizes - window
    # a segment with copies weighs more than one by itself, so its match would grow to its full length
    for segment in np.flatnonzero(copies > 1):
        found[left[segment] : right[segment] + 1] = True
    left, right = left[copies == 1], right[copies == 1]
    from_right = np.ones(len(left), dtype=bool)
    while len(left):
        pick = np.where(from_right, right, left)
        reach = pick + window  # the match is text[reach:pick + window]
        least = np.maximum(left, pick - window)
        last = text[reach - 1]
        low, high = index.first[last], index.first[last + 1]
        going = np.flatnonzero(index.weight[high] - index.weight[low] > 1)
        reach[going] -= 1
        while len(going):
            a, b = index.extend(text[reach[going] - 1], low[going], high[going])
            more = index.weight[b] - index.weight[a] > 1
            going, a, b = going[more], a[more], b[more]
            low[going], high[going] = a, b
            reach[going] -= 1
            going = going[reach[going] > least[going]]
        for first, end in zip(reach[reach <= pick], pick[reach <= pick] + 1):
            found[first:end] = True
        # No window that holds the match and the word before it repeats.  From the right, windows before
        # that word and windows with it are searched apart; from the left, the windows up to it are decided.
        stop, rest = reach - 1, np.minimum(right - 1, reach - 1)
        parts = [
            (left, np.minimum(rest, stop - window), from_right, True),
            (np.maximum(left, stop - window + 1), rest, from_right, False),
            (np.maximum(left + 1, reach), right, ~from_right, True),
        ]
        chosen = [(a[use & (a <= b)], b[use & (a <= b)], side) for a, b, use, side in parts]
        left, right = (np.concatenate([c[k] for c in chosen]) for k in (0, 1))
        from_right = np.concatenate([np.full(len(c[0]), c[2]) for c in chosen])
    return [found[s : s + n - window + 1] for s, n in zip(starts, sizes)]


def remove_repeated_words(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: texts without words in a window that also starts elsewhere."""
    units = windows.Units(split_words, window, 4, 1_500_000)
    found = windows.repeated_stretches(docs, units, lambda contents, copies: repeated_windows(contents, copies, window))

    def kept(text: bytes, cuts: list[int] | None) -> tuple:
        words = text.split()
        gone = windows.covered(cuts, len(words))
        left = [w for w, g in zip(words, gone.tolist()) if not g] if cuts else words
        return len(words), len(words) - len(left), b" ".join(left).decode()

    return windows.finish(found, kept, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
