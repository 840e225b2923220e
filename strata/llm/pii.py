r"""Personal data: fixed forms, and identifiers found through learned contexts.

*Fixed forms.*  E-mail addresses, IP addresses, payment cards and phone numbers
are found by one expression each; matches that fail the form's test are dropped.

*Learned contexts.*  These finds are the seeds.  The two words before a seed are
a lexical pattern, and every token that looks like an identifier is a possible
instance.  Patterns and instances form a graph: a pattern is as good as the share
of its instances that are trusted for one kind, an instance as good as the best
other pattern it occurs with, and a few rounds spread the trust.  Patterns with enough
distinct seeds and high confidence then mark the identifiers that the fixed forms
do not know.

Defined results for odd input: a null text counts as empty; an empty text has no
spans; equal texts have equal spans, each found once; repeated rows give repeated
results; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored

# A run of characters is entered at its start or right after the last match, and
# repeats are possessive: the same matches as the plain forms, in linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TOKEN = r"(?<!\S)\S*[0-9@]\S*"
KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<start:int,kind:int,end:int>>"
ROUNDS = 3


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0)
    value = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int")))
    return F.aggregate(F.transform(reversed_digits, value), F.lit(0), lambda a, x: a + x) % 10 == 0


TESTS = {
    "email": lambda x: F.lit(True),
    "ip": lambda x: F.rlike(x, F.lit(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")),
    "card": lambda x: F.length(_digits(x)).between(14, 19) & _luhn(_digits(x)),
    "phone": lambda x: F.length(_digits(x)).between(10, 15),
}


def matches(text: Column, pattern: str, kind: int, test) -> Column:
    """Spans of all matches that pass ``test``, in code points."""

    def spans(t: Column) -> Column:
        found = F.regexp_extract_all(t, F.lit(pattern), 0)
        gaps = F.split(t, pattern, -1)
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("own"))

        def step(state: Column, x: Column) -> Column:
            begin = state["at"] + F.length(x["gap"])
            end = begin + F.length(x["hit"])
            span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
            return F.struct(end.alias("at"), F.when(test(x["hit"]), F.array_append(state["own"], span)).otherwise(state["own"]).alias("own"))

        pairs = F.arrays_zip(found.alias("hit"), F.slice(gaps, 1, F.greatest(F.size(found), F.lit(0))).alias("gap"))
        return F.aggregate(pairs, start, step, lambda s: s["own"])

    none = F.array().cast(SPANS)
    return F.when(F.rlike(text, F.lit(pattern.replace(r"\G|", ""))), F.transform(F.array(text), spans)[0]).otherwise(none)


def base_spans(text: Column) -> Column:
    """Spans of the fixed forms, by start and then kind."""
    patterns = dict(zip(KINDS, (EMAIL, IP, CARD, PHONE)))
    found = [matches(text, patterns[kind], k, TESTS[kind]) for k, kind in enumerate(KINDS)]
    return F.array_sort(F.concat(*found))


def with_tokens(docs: DataFrame, names: list[str]) -> DataFrame:
    """``names``, a key of the text, its ``base`` spans and all identifier-like ``tokens`` with their contexts.

    A token is a seed with a kind, or a run of at least six characters with a digit
    or an @ that meets no seed; ``pattern`` holds the two words before it.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*names, text.alias("__text"), F.xxhash64(text).alias("key"), F.xxhash64(F.lit(1), text).alias("check"))
    other = matches(F.col("__text"), TOKEN, -1, lambda x: F.length(x) >= 6)
    rows = rows.select("*", base_spans(F.col("__text")).alias("base"), other.alias("other"))

    def described(s: Column) -> Column:
        before = F.substring("__text", F.greatest(s["start"] - 59, F.lit(1)), F.least(s["start"], F.lit(60)))
        return F.struct(
            s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
            F.lower(F.regexp_extract(before, r"(\S+\s+\S+)\s+$", 1)).alias("pattern"),
            F.lower(F.substring("__text", s["start"] + 1, s["end"] - s["start"])).alias("instance"),
        )

    apart = F.filter("other", lambda t: ~F.exists("base", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return rows.select(*names, "key", "check", "base", F.transform(F.concat("base", apart), described).alias("tokens"))


def trusted_patterns(tokens: DataFrame, least_confidence: float, least_seeds: int) -> DataFrame:
    """``pattern, kind`` of the contexts that mark one kind of identifier.

    ``tokens`` has ``pattern, instance, kind``, with kind -1 for unknown ones.
    """
    edges = stored(tokens.where("pattern <> ''").groupBy("pattern", "instance").agg(F.max("kind").alias("kind")))
    kinds = range(len(KINDS))
    scored = None
    for _ in range(ROUNDS):
        own = [(F.col("kind") == k).cast("double") for k in kinds]
        rows = edges
        if scored is not None:
            # the best and the second-best pattern of each unknown instance, so that no pattern confirms itself
            unknown = edges.where("kind < 0").join(scored, "pattern")
            tops = [F.max(F.struct(F.col("score")[k].alias("score"), "pattern")) for k in kinds]
            best = stored(unknown.groupBy("instance").agg(F.array(*tops).alias("best")))
            seconds = [F.max(F.when(F.col("pattern") != F.col("best")[k]["pattern"], F.col("score")[k])) for k in kinds]
            trust = stored(unknown.join(best, "instance").groupBy("instance").agg(F.first("best").alias("best"), F.array(*seconds).alias("second")))
            rows = edges.join(trust, "instance", "left")
            other = [F.when(F.col("best")[k]["pattern"] != F.col("pattern"), F.col("best")[k]["score"]).otherwise(F.col("second")[k]) for k in kinds]
            own = [F.when(F.col("kind") < 0, F.coalesce(other[k], F.lit(0.0))).otherwise(own[k]) for k in kinds]
        scored = rows.groupBy("pattern").agg(
            F.array(*[F.avg(own[k]) for k in kinds]).alias("score"), F.array(*[F.sum((F.col("kind") == k).cast("int")) for k in kinds]).alias("seeds")
        )
        scored = stored(scored.where("exists(seeds, n -> n > 0)"))
    best = F.array_position("score", F.array_max("score")).cast("int") - 1
    return scored.where(F.array_max("score") >= least_confidence).select("pattern", best.alias("kind"), "seeds").where(
        F.get("seeds", F.col("kind")) >= least_seeds
    ).select("pattern", "kind")


def learned_spans(found: DataFrame, least_confidence: float = 0.8, least_seeds: int = 3) -> DataFrame:
    """``key, check, learned``: for each text the spans that only trusted contexts reveal; ``found`` is stored."""
    tokens = found.select("key", "check", F.explode("tokens").alias("t")).select("key", "check", "t.*")
    patterns = stored(trusted_patterns(tokens, least_confidence, least_seeds))
    unseen = tokens.where("kind < 0").drop("kind").join(patterns, "pattern")
    return stored(unseen.groupBy("key", "check").agg(F.array_sort(F.collect_set(F.struct("start", "kind", "end"))).cast(SPANS).alias("learned")))


def find(docs: DataFrame) -> DataFrame:
    """``doc_id, base, spans`` of every row: the fixed forms, and these with the learned finds."""
    found = stored(with_tokens(docs.select("doc_id", "text"), ["doc_id"]))
    rows = found.select("doc_id", "key", "check", "base").join(learned_spans(found), ["key", "check"], "left")
    return rows.select("doc_id", "base", F.array_sort(F.concat("base", F.coalesce("learned", F.array().cast(SPANS)))).alias("spans"))


def summary(found: DataFrame) -> DataFrame:
    """Counts, checksum and list of spans for each row of ``find``."""
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = {k})) as bigint)").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, hash_of(F.col("base")).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with every find replaced by its kind in angle brackets; of overlapping finds the first counts."""
    found = stored(with_tokens(docs.select("text"), []))
    learned = learned_spans(found)
    key = [F.xxhash64(F.coalesce("text", F.lit(""))).alias("__key"), F.xxhash64(F.lit(1), F.coalesce("text", F.lit(""))).alias("__check")]
    learned = learned.select(F.col("key").alias("__key"), F.col("check").alias("__check"), F.col("learned").alias("__learned"))
    rows = docs.select("*", *key).join(learned, ["__key", "__check"], "left")
    spans = F.array_sort(F.concat(base_spans(F.coalesce("text", F.lit(""))), F.coalesce("__learned", F.array().cast(SPANS))))
    rows = rows.withColumn("__spans", spans)

    def step(state: Column, s: Column) -> Column:
        before = F.substring("text", state["at"] + 1, s["start"] - state["at"])
        tag = F.concat(F.lit("<"), F.get(F.array(*map(F.lit, KINDS)), s["kind"]), F.lit(">"))
        grown = F.struct(s["end"].alias("at"), F.concat(state["done"], before, tag).alias("done"))
        return F.when(s["start"] >= state["at"], grown).otherwise(state)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    masked = F.aggregate("__spans", start, step, lambda s: F.concat(s["done"], F.substring("text", s["at"] + 1, F.length("text"))))
    text = F.when(F.size("__spans") > 0, masked).otherwise(F.col("text"))
    return rows.select(*[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns])


def hash_of(spans: Column) -> Column:
    return F.sha2(span_list(spans).cast("binary"), 256)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
