"""URL filtering by host and path rules, completed by mined token combinations.

Hand-written rules decide the addresses they fit, the longest fitting rule first.
Those decisions are labels for the rest: FP-growth mines which combinations of
URL tokens go with blocked addresses.  Tokens that the hand-written rules consist of
take no part, for they only repeat the label.  A combination becomes a rule if it has
enough support and confidence, and proves right on labelled addresses that mining did
not see.  An inverted index from tokens to mined rules finds the addresses that hold
all tokens of a rule.

Defined results for odd input: an address that is null or has no ``://`` has an
empty host and path, fits no rule and is allowed; repeated rows give repeated
results; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import re

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK, ALLOW = "block", "allow"


def host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest of ``(verdict, host, path)`` that fits the columns ``host`` and ``path``; else null."""
    by_length = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    choices = None
    for verdict, host, path in by_length:
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path))
        found = F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))
        choices = F.when(fits, found) if choices is None else choices.when(fits, found)
    return choices


def url_tokens() -> Column:
    """Distinct tokens of an address: names of the host and words of the path, each marked with its part."""
    names = F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.transform(F.split(F.lower("path"), r"[^\p{L}\p{N}]+"), lambda x: F.concat(F.lit("path:"), x))
    return F.filter(F.array_distinct(F.concat(names, words)), lambda x: F.length(x) > 5)


def known_tokens(rules: list[tuple[str, str, str]]) -> list[str]:
    """Tokens that the hand-written rules consist of."""
    hosts = {f"host:{name}" for _, host, _ in rules for name in host.split(".")}
    return sorted(hosts | {f"path:{word}" for _, _, path in rules for word in re.findall(r"[^\W_]+", path.lower())})


def mine_rules(labelled: DataFrame, least_support: float, least_confidence: float, least_pages: int) -> DataFrame:
    """``rule_id, tokens``: combinations of tokens that go with blocked addresses.

    ``labelled`` has ``tokens`` and ``verdict``.  Support, as a share and as a number of
    addresses, bounds the number of rules: an address has few tokens, so few can occur
    in that share of them all.  A rule is pruned if it does not raise the share of
    blocked addresses, or if a part of its tokens is a rule already.
    """
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    support = max(least_support, least_pages / max(1, items.count()))
    if support > 1:  # fewer labelled addresses than a rule needs
        return labelled.sparkSession.createDataFrame([], "rule_id bigint, tokens array<string>")
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=least_confidence).fit(items)
    found = model.associationRules.where((F.col("consequent")[0] == f"verdict:{BLOCK}") & (F.col("lift") > 1))
    found = stored(found.select(F.array_sort("antecedent").alias("tokens")).withColumn("rule_id", F.xxhash64("tokens")))
    # a part of a rule shares a token with it
    token = found.select("rule_id", "tokens", F.explode("tokens").alias("token"))
    part = token.select(F.col("rule_id").alias("part_id"), F.col("tokens").alias("part"), "token")
    wider = (
        token.join(part, "token").where("part_id <> rule_id and size(part) < size(tokens) and size(array_except(part, tokens)) = 0")
        .select("rule_id").distinct()
    )
    return found.join(wider, "rule_id", "left_anti").select("rule_id", "tokens")


def matches(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The rows of ``places`` (with ``tokens``) for each stored rule whose tokens they all hold, without ``tokens``."""
    index = rules.select("rule_id", F.size("tokens").alias("needed"), F.explode("tokens").alias("token"))
    own = [c for c in places.columns if c != "tokens"]
    held = places.select(*own, F.explode("tokens").alias("token")).join(index, "token")
    return held.groupBy(*own, "rule_id", "needed").count().where("count = needed").select(*own, "rule_id")


def proven_rules(labelled: DataFrame, least_support: float, least_confidence: float, least_pages: int) -> DataFrame:
    """Rules mined on four fifths of the labelled addresses that also hold on the others.

    ``labelled`` has ``host``, ``path``, ``tokens`` and ``verdict``.
    """
    unseen = F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0
    mined = stored(mine_rules(labelled.where(~unseen).select("tokens", "verdict"), least_support, least_confidence, least_pages))
    tried = matches(labelled.where(unseen), mined).groupBy("rule_id").agg(F.avg((F.col("verdict") == BLOCK).cast("double")).alias("precision"))
    return stored(mined.join(tried.where(F.col("precision") >= least_confidence), "rule_id", "left_semi"))


def judge(
    pages: DataFrame,
    rules: list[tuple[str, str, str]],
    least_support: float = 0.002,
    least_confidence: float = 0.9,
    least_pages: int = 20,
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id``, ``url``).

    A mined rule needs ``least_support`` of the labelled addresses, and ``least_pages``.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = stored(parts.withColumn("fit", longest_rule(rules)))
    # equal addresses are judged once
    places = parts.groupBy("host", "path").agg(F.first("fit").alias("fit"), F.count("*").alias("n"))
    told = F.array(*map(F.lit, known_tokens(rules)))
    places = stored(places.where("host <> ''").withColumn("tokens", F.array_except(url_tokens(), told)))
    labelled = places.where("fit is not null").select("host", "path", "tokens", "fit.verdict")
    mined = proven_rules(labelled, least_support, least_confidence, least_pages)
    blocked = matches(places.where("fit is null").select("host", "path", "tokens"), mined)
    blocked = stored(blocked.select("host", "path").distinct().withColumn("mined", F.lit(BLOCK)))
    return parts.join(blocked, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", "mined", F.lit(ALLOW)).alias("verdict")
    )
