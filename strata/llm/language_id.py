"""Language identification by sparse multinomial logistic regression.

Features are the character n-grams (one to three letters) of the whole text,
hashed into a fixed number of columns and weighted by TF-IDF.  Document
frequencies are counted over all learnable documents.  The weights are trained
with the follow-the-regularised-leader rule and an elastic-net penalty on a
bounded sample of labelled documents (``sample_rows``), in which every language has
the same room, and a temperature fitted on a part of the sample that training did
not see calibrates the probabilities.

Defined results for odd input: a text that is null or has no letter is ``und``
with score 0; rows with a null label are never learned from; repeated rows count
as often as they occur; if nothing can be learned, every text is ``und``; an
empty table gives no rows; no column but the text influences a prediction.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import stored

UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
BLANK = re.compile(r"[\W\d_]+")
CHUNK = 1 << 20


@dataclass
class Settings:
    columns: int = 1 << 15
    sample_rows: int = 6000  # labelled documents that training may use, shared equally by the languages
    epochs: int = 2
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1e-4
    l2: float = 1e-3


def term_counts(text: str, columns: int) -> np.ndarray:
    """How often the hashed n-grams occur in the whole text."""
    counts = np.zeros(columns, dtype=np.int64)
    letters = np.frombuffer(BLANK.sub(" ", f" {text.lower()} ").encode("utf-32-le"), dtype=np.uint32)
    for at in range(0, len(letters), CHUNK):  # chunks overlap by two letters and bound the memory
        x = letters[at : at + CHUNK + 2]
        one = x * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + x[1:]
        three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE35) + x[2:]
        for grams in (one[:CHUNK], two[:CHUNK], three[:CHUNK]):
            grams = (grams ^ (grams >> np.uint32(16))) * np.uint32(0x27D4EB2F)
            counts += np.bincount(grams >> np.uint32(32 - columns.bit_length() + 1), minlength=columns)
    return counts


def features(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Columns and TF-IDF weights of unit length."""
    counts = term_counts(text, len(idf))
    at = np.flatnonzero(counts)
    weights = (1 + np.log(counts[at])) * idf[at]
    length = np.linalg.norm(weights)
    return at, weights / length if length else weights


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class Model:
    labels: list[str]
    idf: np.ndarray
    weights: np.ndarray  # columns x labels
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        at, x = features(text, self.idf)
        return x @ self.weights[at]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.labels or not LETTER.search(text):
            return UNKNOWN, 0.0
        p = softmax(self.logits(text) / self.temperature)
        best = int(p.argmax())
        return self.labels[best], float(p[best])


def document_frequencies(docs: DataFrame, columns: int) -> tuple[np.ndarray, int]:
    """In how many of all documents each column occurs, and their number."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(columns, dtype=np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen += term_counts(text, columns) > 0
                rows += 1
        if rows:
            at = np.flatnonzero(seen)
            yield pd.DataFrame({"at": np.append(at, -1), "n": np.append(seen[at], rows)})

    sums = docs.select("text").mapInPandas(count, "at int, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(columns + 1)
    out[sums["at"].to_numpy(dtype=int)] = sums["n"]  # at -1, the last place: the number of documents
    return out[:-1], int(out[-1])


def follow_the_leader(rows: list[tuple], labels: int, s: Settings) -> np.ndarray:
    """FTRL-proximal training over ``(columns, values, label)`` rows."""
    z, n = np.zeros((s.columns, labels)), np.zeros((s.columns, labels))

    def weights(at) -> np.ndarray:
        w = -(z[at] - np.sign(z[at]) * s.l1) / ((s.beta + np.sqrt(n[at])) / s.alpha + s.l2)
        return np.where(np.abs(z[at]) <= s.l1, 0.0, w)

    for _ in range(s.epochs):
        for at, x, label in rows:
            w = weights(at)
            error = softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / s.alpha * w
            n[at] += g * g
    return weights(slice(None))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on documents that training did not see."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.02, 5, 60)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def train(docs: DataFrame, settings: Settings | None = None) -> Model:
    """Learn from the ``text`` and ``lang`` of ``docs``."""
    s = settings or Settings()
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    seen, total = document_frequencies(known, s.columns)
    if not total:
        return Model([], np.zeros(s.columns), np.zeros((s.columns, 0)))
    idf = np.log((1 + total) / (1 + seen)) + 1
    # an even draw by content within each language: the same rows on every run and in every partitioning
    sizes = stored(known.groupBy("lang").agg(F.count("*").alias("__rows")))
    room = -(-s.sample_rows // max(1, sizes.count()))
    place = F.xxhash64(F.lit("sample"), "text") / 2.0**64 + 0.5  # from 0 to 1
    drawn = known.join(sizes, "lang").where(place <= F.lit(2.0 * room) / F.col("__rows"))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t, idf) for t in batch["text"]]
            yield pd.DataFrame({
                "lang": batch["lang"], "order": batch["order"],
                "at": [a.astype("<u2" if s.columns <= 1 << 16 else "<u4").tobytes() for a, _ in found],
                "x": [x.astype("<f4").tobytes() for _, x in found],
            })

    order = F.xxhash64(F.lit("order"), "text").alias("order")
    # twice the room was drawn, or much more where copies are drawn together; each language keeps its first rows
    first = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    sample = drawn.select("text", "lang", order).withColumn("__place", first).where(F.col("__place") <= room).repartition("order")
    rows = sample.mapInPandas(vectors, "lang string, order bigint, at binary, x binary").collect()
    rows.sort(key=lambda r: (r.order, r.lang))
    labels = sorted({r.lang for r in rows})
    kind = "<u2" if s.columns <= 1 << 16 else "<u4"
    data = [(np.frombuffer(r.at, kind), np.frombuffer(r.x, "<f4").astype(float), labels.index(r.lang)) for r in rows]
    held = data[::5] if len(data) >= 50 else []
    weights = follow_the_leader([d for i, d in enumerate(data) if not held or i % 5], len(labels), s)
    logits = np.array([x @ weights[at] for at, x, _ in held])
    return Model(labels, idf, weights, fit_temperature(logits, np.array([d[2] for d in held])))


def language_of(text: Column, model: Model) -> Column:
    """A struct ``lang, score``; the model is sent to each executor once and has a fixed size."""
    from pyspark.sql import SparkSession

    # plain values, so that a worker can read them before it has imported this library
    values = (model.labels, model.idf.astype(np.float32), model.weights.astype(np.float32), model.temperature)
    shared = SparkSession.getActiveSession().sparkContext.broadcast(values)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = Model(*shared.value)
        return pd.DataFrame([known.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """Every fifth document, by the checksum of its id, is kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def identify(docs: DataFrame, settings: Settings | None = None) -> DataFrame:
    """``doc_id, held_out, lang_pred, score``, learned from the documents that are not held out."""
    model = train(docs.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(False))), settings)
    return docs.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), language_of(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def keep_identified(docs: DataFrame, least_score: float = 0.5, settings: Settings | None = None) -> DataFrame:
    """The documents in which one language is more likely than not; the others go.

    Without any label to learn from, all documents with letters stay.
    """
    model = train(docs, settings)
    if not model.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select("*", language_of(F.col("text"), model).alias("__found"))
    kept = found.where((F.col("__found.lang") != UNKNOWN) & (F.col("__found.score") >= least_score))
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])
