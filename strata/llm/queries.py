"""The corpus jobs with their production parameters, as functions of ``(spark, source_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    byte_repeats, decontamination, inner_products, language_id, licenses, packing, pii, set_join, simhash, spelling, url_rules,
    whitening, word_repeats,
)
from strata.llm.tables import read

LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece."""
    return packing.with_checksums(packing.pack(read(spark, source_dir, "documents"), word_tokenizer()))


def remove_repeated_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without repeated windows of 35 words, as a checksum."""
    found = word_repeats.remove_repeated_words(read(spark, source_dir, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def find_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return decontamination.contained_items(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.identify(read(spark, source_dir, "documents"))


def scan_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return licenses.summary(licenses.detect(read(spark, source_dir, "documents"), LICENSE_PHRASES))


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.summary(pii.find(read(spark, source_dir, "documents")))


def remove_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without repeated strings of 400 bytes, as a checksum."""
    found = byte_repeats.remove_repeated_bytes(read(spark, source_dir, "documents"), window=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def judge_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which page addresses to block."""
    return url_rules.judge(read(spark, source_dir, "pages"), URL_RULES)


def search_inner_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector among all vectors."""
    return inner_products.top_products(read(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by four-word shingles and four differing bits."""
    found = simhash.near_duplicate_groups(read(spark, source_dir, "documents"), shingle=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def join_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The similarity class of every document, by five-word shingles and a Jaccard similarity of 0.8."""
    return set_join.similarity_classes(read(spark, source_dir, "documents"), width=5, percent=80)


def whiten_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings on the 32 leading components of their covariance, scaled to variance one."""
    return whitening.whiten(read(spark, source_dir, "embeddings"), components=32)


def group_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """All words of at least six letters and five occurrences, with the frequent word that each is a variant of."""
    return spelling.variants(spelling.word_counts(read(spark, source_dir, "documents"), slip_every=199))
