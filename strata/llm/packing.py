"""Packing of tokenised documents into training sequences of several lengths.

Every document is turned into token ids plus one closing id and routed by its
length to a tier of sequences (256, 512, 1024 or 2048 tokens by default): whole
longest sequences are cut from the document first, the rest goes to the shortest
tier that holds it.  A tier fills its open sequence to the last token and cuts
the document there.  When a partition ends, its open long sequences are filled
from the open shorter ones, and what is still left over is cut into sequences
whose lengths are powers of two, so that no padding is needed.

Sequences are collected into steps of equal token counts: a step of a tier holds
``step_tokens / tier`` sequences, so every full step costs the same work.

Each Spark partition packs its own documents as a stream: nothing is shuffled,
and a task holds one batch of documents and one open sequence for each tier.

Defined results for odd input: a null text counts as empty, and an empty text
gives one piece with the closing id alone; repeated rows are packed like any
others; an empty table gives no pieces; other columns are ignored.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIERS = (256, 512, 1024, 2048)
PIECES = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "tier int, step_id bigint, ids binary"
)


class UnusualWord(Exception):
    """A word whose text has to go through the tokenizer as a whole."""


class WordIds(dict):
    """Ids of lower-cased words, and of the parts that they share, worked out when first asked for."""

    LETTER, NUMBER = "a-zªµºß-öø-ɏ", "0-9²³¹¼-¾"
    RARE = re.compile("[ɐ-\U0010ffff]")
    PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTER}]+|[{NUMBER}]|[^{LETTER}{NUMBER}]+")

    def __init__(self, model):
        self.model = model
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in byte-level BPE
        rest = iter(range(256, 512))
        self.letters = "".join(chr(b if b in plain else next(rest)) for b in range(256))

    def __missing__(self, word: str) -> bytes:
        parts = self.PARTS.findall(word)
        if len(parts) > 1:
            found = b"".join([self[part] for part in parts])
        else:
            symbols = word
            if not (word.isascii() and word.isprintable()):
                if self.RARE.search(word):
                    raise UnusualWord(word)
                symbols = word.encode().decode("latin-1").translate(self.letters)
            ids = [token.id for token in self.model.tokenize(symbols)]
            found = struct.pack(f"<{len(ids)}I", *ids)
        self[word] = found
        return found

    def halve(self) -> None:
        """Forget the newer half; the common words are in the older one."""
        older = list(islice(self.items(), len(self) // 2))
        self.clear()
        self.update(older)


class WordTokenizer:
    """Token ids of whole texts, with the ids of words seen before kept in memory.

    It gives what ``Tokenizer.encode`` gives for a vocabulary that lower-cases,
    drops white space and never merges across it.  That is checked against the
    tokenizer's own settings; texts with rare characters or special tokens, and
    all texts of other tokenizers, go through the tokenizer unchanged.
    """

    MAX_WORDS = 600_000  # words and parts in memory
    UNUSUAL = ("<|", "\x1c", "\x1d", "\x1e", "\x1f")  # special tokens; white space to Python alone

    def __init__(self, path: str):
        import json

        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        steps = (settings["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        split = steps[0].get("pattern", {}).get("Regex")
        self.by_word = (
            split == r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            and [x["type"] for x in settings["normalizer"].get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
            and all(x["content"].startswith("<|") for x in settings["added_tokens"])
        )
        self.words = WordIds(self.tokenizer.model)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if self.by_word and not any(part in text for part in self.UNUSUAL):
            if len(self.words) > self.MAX_WORDS:
                self.words.halve()
            try:
                return b"".join(map(self.words.__getitem__, text.lower().split()))
            except UnusualWord:
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


_LOADED: dict[str, WordTokenizer] = {}


def tokenizer_at(path: str) -> WordTokenizer:
    """The worker process's tokenizer, read once."""
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]


class Packer:
    """Open sequences of one partition."""

    def __init__(self, partition: int, tiers: tuple[int, ...], step_tokens: int):
        self.tiers, self.step_tokens = sorted(tiers), step_tokens
        self.first = partition << 40
        self.sequences = self.steps = 0
        self.open: dict[int, list[tuple]] = {t: [] for t in self.tiers}
        self.used = dict.fromkeys(self.tiers, 0)
        self.step_of: dict[int, tuple[int, int]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        total = len(ids) // 4
        longest, start = self.tiers[-1], 0
        while total - start >= longest:
            self.close(longest, [(doc_id, start, longest, total, ids[4 * start : 4 * (start + longest)])])
            start += longest
        if start < total:
            tier = next(t for t in self.tiers if t >= total - start)
            self.put(tier, (doc_id, start, total - start, total, ids[4 * start :]))

    def put(self, tier: int, piece: tuple) -> None:
        """Append a piece to the tier's open sequence, cutting it where the sequence is full."""
        doc_id, start, length, total, ids = piece
        while length:
            n = min(length, tier - self.used[tier])
            self.open[tier].append((doc_id, start, n, total, ids[: 4 * n]))
            self.used[tier] += n
            start, length, ids = start + n, length - n, ids[4 * n :]
            if self.used[tier] == tier:
                self.close(tier, self.open[tier])
                self.open[tier], self.used[tier] = [], 0

    def close(self, size: int, pieces: list[tuple]) -> None:
        step, filled = self.step_of.get(size, (None, 0))
        if step is None or filled + size > self.step_tokens:
            step, filled = self.first + self.steps, 0
            self.steps += 1
        self.step_of[size] = step, filled + size
        offset = 0
        for doc_id, start, length, total, ids in pieces:
            self.rows.append((doc_id, start, length, total, self.first + self.sequences, offset, size, step, ids))
            offset += length
        self.sequences += 1

    def finish(self) -> None:
        """Fill the longest open sequence from the shorter tiers, then cut the rest at powers of two."""
        longest = self.tiers[-1]
        for tier in self.tiers[-2::-1]:
            left, self.open[tier], self.used[tier] = self.open[tier], [], 0
            for piece in left:
                self.put(longest, piece)
        left, rest = self.open[longest], self.used[longest]
        while rest:
            size = 1 << (rest.bit_length() - 1)
            room, taken = size, []
            while room:
                doc_id, start, length, total, ids = left.pop(0)
                n = min(room, length)
                taken.append((doc_id, start, n, total, ids[: 4 * n]))
                if n < length:
                    left.insert(0, (doc_id, start + n, length - n, total, ids[4 * n :]))
                room -= n
            self.close(size, taken)
            rest -= size

    def drain(self) -> pd.DataFrame:
        names = [c.split()[0] for c in PIECES.split(", ")]
        out = pd.DataFrame(self.rows, columns=names)
        out["doc_id"] = out["doc_id"].astype("Int64")
        self.rows = []
        return out


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    closing_id: int = 1,
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = 65_536,
) -> DataFrame:
    """Pieces of all documents with their place in the packed sequences.

    ``docs`` needs ``doc_id`` and ``text``.  ``start`` counts the document's ids
    before the piece, ``offset`` the ids before it in its sequence, ``ids`` holds
    the piece's ids as little-endian unsigned 32-bit numbers and ``tier`` the
    sequence's length.
    """
    if any(t & (t - 1) for t in tiers):
        raise ValueError("tiers must be powers of two")
    closing = np.array([closing_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokenizer_at(tokenizer_path).encode
        packer = Packer(TaskContext.get().partitionId(), tiers, step_tokens)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].array, batch["text"].array):
                packer.add(None if pd.isna(doc_id) else int(doc_id), encode(text or "") + closing)
                if len(packer.rows) >= 4096:
                    yield packer.drain()
        packer.finish()
        if packer.rows:
            yield packer.drain()

    return docs.select("doc_id", "text").mapInPandas(run, PIECES)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace each piece's ids by their CRC-32."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "tier", "step_id",
    )
