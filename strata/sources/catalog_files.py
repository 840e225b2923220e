"""Metadata files as a catalog table.

A metadata file is a JSON object keyed by table name, each value holding
layer, source, summary, group, columns, relations and (for derived tables)
base table and joins.  ``scan_metadata_files`` reads a folder tree of such
files into the ``meta_table`` shape (one row per table and file; a file that
does not parse yields a row without columns, which the catalog skips), and
``write_metadata_files`` writes the shape back as one file per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from strata.sources.schemas import schema_of

ENTRY_FIELDS = ("layer", "source_db", "source_table", "logic_summary", "description", "group", "columns",
                "relations", "base_table", "joins")


def _entry_schema() -> StructType:
    meta = schema_of("meta_table")
    return StructType([meta[f] for f in ENTRY_FIELDS])


def scan_metadata_files(spark: SparkSession, root: str, pattern: str = "*.json") -> DataFrame:
    """Every file matching ``pattern`` under ``root`` (recursively) as ``meta_table`` rows."""
    texts = (spark.read.option("wholetext", True).option("recursiveFileLookup", True)
             .option("pathGlobFilter", pattern).text(root)
             .select("value", F.col("_metadata.file_path").alias("file_path")))
    parsed = texts.select("file_path", F.from_json("value", MapType(StringType(), _entry_schema())).alias("m"))
    entries = parsed.select("file_path", F.explode_outer("m").alias("table_name", "e"))
    cols = [F.col(f"e.{f}").alias(f) for f in ENTRY_FIELDS]
    out = entries.select("file_path", "table_name", *cols)
    bad = out.where(F.col("table_name").isNull()).select(
        "file_path", F.regexp_extract("file_path", r"([^/]*)\.json$", 1).alias("table_name"),
        *[F.lit(None).cast(_entry_schema()[f].dataType).alias(f) for f in ENTRY_FIELDS],
    ).withColumn("layer", F.lit("UNKNOWN"))
    return out.where(F.col("table_name").isNotNull()).unionByName(bad).select(*schema_of("meta_table").fieldNames())


def write_metadata_files(meta: DataFrame, root: str) -> None:
    """Write one JSON metadata file per table under ``root/table_name=<name>/`` (Spark names them ``*.txt``)."""
    body = F.to_json(F.create_map(F.col("table_name"), F.struct(*[F.col(f) for f in ENTRY_FIELDS])))
    meta.select("table_name", body.alias("value")).write.mode("overwrite").partitionBy("table_name").text(root)
