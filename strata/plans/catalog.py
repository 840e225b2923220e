"""The catalog: table metadata held as DataFrames.

Metadata files (one row each in ``meta_table``) are flattened into the
catalog's table, column, relation and lineage lists.  Files without a
column list are bad and skipped; when several files name the same table the
greatest file path wins.  Everything here is distributed: the catalog is
never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.catalog_text import (
    card_text,
    group_id,
    group_label,
    dense_from_counts,
    port_parts,
    remove_blanks,
    reverse_cardinality,
    scope_group_id,
    split_on_clause,
    token_buckets,
)
from strata.operators.latest import latest_per_key
from strata.sources.tables import read_table

DEFAULT_DIM = 768


def winning_files(meta: DataFrame) -> DataFrame:
    """One metadata row per table name: the greatest file path among good files."""
    good = meta.where(F.col("columns").isNotNull())
    return latest_per_key(good, ["table_name"], ["file_path"])


def tables_list(win: DataFrame) -> DataFrame:
    g = F.col("group")
    return win.select(
        "table_name", "file_path", "layer", "source_db", "source_table",
        F.coalesce("logic_summary", "description").alias("summary"),
        group_label(g).alias("group_label"), group_id(g).alias("group_id"),
        F.size("columns").cast("int").alias("column_count"),
        F.col("base_table").isNotNull().alias("has_lineage"),
    )


def columns_list(win: DataFrame) -> DataFrame:
    exploded = win.select("table_name", F.posexplode("columns").alias("pos", "c"))
    return exploded.select(
        "table_name", (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.col("c.name").alias("name"), F.col("c.type").alias("type"), F.col("c.comment").alias("comment"),
        F.col("c.nullable").alias("nullable"), F.col("c.primary_key").alias("primary_key"),
    )


def relations_list(win: DataFrame) -> DataFrame:
    exploded = win.select("table_name", F.posexplode("relations").alias("pos", "r"))
    column_name, target_column = split_on_clause(F.col("r.on"))
    return exploded.select(
        "table_name", (F.col("pos") + 1).cast("int").alias("position"), F.col("r.target").alias("target"),
        column_name.alias("column_name"), target_column.alias("target_column"),
        F.col("r.cardinality").alias("cardinality"),
    )


def lineage_list(win: DataFrame) -> DataFrame:
    base = win.where(F.col("base_table").isNotNull()).select(
        "table_name", F.col("base_table").alias("upstream"), F.lit("base").alias("kind"), F.lit(0).alias("position")
    )
    joins = win.select("table_name", F.posexplode("joins").alias("pos", "j")).select(
        "table_name", F.col("j.table").alias("upstream"), F.lit("join").alias("kind"),
        (F.col("pos") + 1).cast("int").alias("position"),
    )
    return base.unionByName(joins)


def cards(win: DataFrame) -> DataFrame:
    return win.select(
        "table_name",
        card_text(F.col("table_name"), F.col("logic_summary"), F.col("description"), F.col("layer"),
                  F.col("columns"), F.col("base_table"), F.col("joins")).alias("card"),
    )


def hash_embedding(cards_df: DataFrame, dim: int = DEFAULT_DIM, key: str = "table_name", text: str = "card") -> DataFrame:
    """Offline lexical vector of each card: hashed token counts, L2-normalised.

    Tokens are exploded and counted per (card, bucket) with a map-side
    combined aggregate; each card's sparse counts are then spread into a
    dense vector.  A card without tokens gets all zeros.
    """
    tokens = cards_df.select(key, F.explode_outer(token_buckets(F.col(text), dim)).alias("bucket"))
    per_bucket = tokens.groupBy(key, "bucket").agg(F.count("bucket").alias("n"))
    per_card = per_bucket.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.when(F.col("n") > 0, F.struct("bucket", "n")))).alias("counts"),
        F.sum(F.col("n") * F.col("n")).alias("sum_sq"),
    )
    return per_card.select(key, dense_from_counts(F.col("counts"), F.col("sum_sq"), dim).alias("embedding"))


def harvest(columns: DataFrame, wanted: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Information-schema column listings turned into catalog column rows.

    ``wanted`` are (schema, table) pairs matched exactly; empty means all.
    """
    rows = columns
    if wanted:
        pairs = columns.sparkSession.createDataFrame(list(wanted), "table_schema string, table_name string")
        rows = columns.join(pairs, ["table_schema", "table_name"], "left_semi")
    return rows.select(
        F.concat(F.lit("ods_"), "table_schema", F.lit("_"), "table_name").alias("table_name"),
        F.col("ordinal_position").alias("ordinal"),
        F.col("column_name").alias("name"),
        F.upper("data_type").alias("type"),
        F.col("column_comment").alias("comment"),
        (F.col("is_nullable") == "YES").alias("nullable"),
        (F.col("column_key") == "PRI").alias("primary_key"),
        F.col("column_default").alias("default_value"),
    )


ER_SCHEMA = StructType.fromJson({
    "type": "struct",
    "fields": [{"name": "data", "nullable": True, "metadata": {}, "type": {
        "type": "struct", "fields": [
            {"name": "dbName", "type": "string", "nullable": True, "metadata": {}},
            {"name": "umlContent", "nullable": True, "metadata": {}, "type": {"type": "struct", "fields": [
                {"name": "tables", "nullable": True, "metadata": {}, "type": {"type": "array", "containsNull": True,
                 "elementType": {"type": "struct", "fields": [
                     {"name": "tableName", "type": "string", "nullable": True, "metadata": {}},
                     {"name": "comment", "type": "string", "nullable": True, "metadata": {}},
                     {"name": "fields", "nullable": True, "metadata": {}, "type": {"type": "array",
                      "containsNull": True, "elementType": {"type": "struct", "fields": [
                          {"name": "name", "type": "string", "nullable": True, "metadata": {}},
                          {"name": "type", "type": "string", "nullable": True, "metadata": {}},
                          {"name": "comment", "type": "string", "nullable": True, "metadata": {}},
                          {"name": "nullable", "type": "boolean", "nullable": True, "metadata": {}},
                          {"name": "primaryKey", "type": "boolean", "nullable": True, "metadata": {}}]}}}]}}},
                {"name": "edges", "nullable": True, "metadata": {}, "type": {"type": "array", "containsNull": True,
                 "elementType": {"type": "struct", "fields": [
                     {"name": "source", "nullable": True, "metadata": {}, "type": {"type": "struct", "fields": [
                         {"name": "port", "type": "string", "nullable": True, "metadata": {}}]}},
                     {"name": "target", "nullable": True, "metadata": {}, "type": {"type": "struct", "fields": [
                         {"name": "port", "type": "string", "nullable": True, "metadata": {}}]}},
                     {"name": "label", "nullable": True, "metadata": {}, "type": {"type": "struct", "fields": [
                         {"name": "text", "type": "string", "nullable": True, "metadata": {}}]}}]}}}]}}]}}],
})


def parsed_exports(exports: DataFrame) -> DataFrame:
    """Valid exports: JSON that parses, with a database name and at least one table."""
    doc = F.from_json("body", ER_SCHEMA).alias("doc")
    parsed = exports.select("export_id", doc)
    ok = F.col("doc.data.dbName").isNotNull() & (F.coalesce(F.size("doc.data.umlContent.tables"), F.lit(0)) > 0)
    return parsed.where(ok).select(
        "export_id", F.col("doc.data.dbName").alias("db_name"),
        F.col("doc.data.umlContent.tables").alias("tables"), F.col("doc.data.umlContent.edges").alias("edges"),
    )


def er_relations(exports: DataFrame) -> DataFrame:
    """Two-way table relations of ER exports; malformed edges are dropped."""
    return er_edges(exports).drop("own_column")


def er_edges(exports: DataFrame) -> DataFrame:
    """The rows of ``er_relations`` with the column on each row's own side.

    An edge is kept in the direction of each endpoint whose table is one of
    the export's tables; the back edge gets the reversed cardinality.
    """
    valid = parsed_exports(exports).withColumn("names", F.transform("tables", lambda t: t["tableName"]))
    edges = valid.select("export_id", "db_name", "names", F.explode("edges").alias("e"))
    s, t = port_parts(F.col("e.source.port")), port_parts(F.col("e.target.port"))
    text = F.col("e.label.text")
    card = F.when(text.isNull(), F.lit("1:n")).otherwise(remove_blanks(text))
    ends = edges.select("export_id", "db_name", "names", s.alias("s"), t.alias("t"), card.alias("card")).where(
        F.col("s").isNotNull() & F.col("t").isNotNull()
    )
    s_name = F.concat(F.lit("ods_"), F.col("s.db"), F.lit("_"), F.col("s.table"))
    t_name = F.concat(F.lit("ods_"), F.col("t.db"), F.lit("_"), F.col("t.table"))
    fwd = ends.where(F.array_contains("names", F.col("s.table"))).select(
        "export_id",
        F.concat(F.lit("ods_"), "db_name", F.lit("_"), F.col("s.table")).alias("table_name"),
        t_name.alias("target"),
        F.concat(s_name, F.lit("."), F.col("s.field"), F.lit(" = "), t_name, F.lit("."), F.col("t.field")).alias("on_clause"),
        F.col("card").alias("cardinality"), F.col("s.field").alias("own_column"),
    )
    back = ends.where(F.array_contains("names", F.col("t.table"))).select(
        "export_id",
        F.concat(F.lit("ods_"), "db_name", F.lit("_"), F.col("t.table")).alias("table_name"),
        s_name.alias("target"),
        F.concat(t_name, F.lit("."), F.col("t.field"), F.lit(" = "), s_name, F.lit("."), F.col("s.field")).alias("on_clause"),
        reverse_cardinality(F.col("card")).alias("cardinality"), F.col("t.field").alias("own_column"),
    )
    return fwd.unionByName(back)


def built_table_entry(spark: SparkSession, name: str, layer: str, schema: StructType, comments: dict,
                      base: str | None, joins: Sequence[str], group: str | None = None,
                      summary: str | None = None) -> DataFrame:
    """A catalog row (``meta_table`` shape) describing a table this library built."""
    columns = [
        (f.name, f.dataType.simpleString(), comments.get(f.name), f.nullable, False) for f in schema.fields
    ]
    join_rows = [(j, None, "LEFT") for j in joins]
    row = (f"built/{name}.json", name, layer, None, None, summary, None, group, columns, None, base, join_rows or None)
    meta_schema = read_schema_meta(spark)
    return spark.createDataFrame([row], meta_schema)


def read_schema_meta(spark: SparkSession) -> StructType:
    from strata.sources.schemas import schema_of

    return schema_of("meta_table")


def upsert_entry(catalog: DataFrame, entry: DataFrame) -> DataFrame:
    """Replace any catalog row of the entry's table name, then add the entry."""
    return catalog.join(entry.select("table_name"), "table_name", "left_anti").unionByName(entry)


def scope_columns(win: DataFrame, group: str, planned: Sequence[str] = ()) -> DataFrame:
    """Raw-layer columns a detail model of ``group`` may use, narrowed to ``planned`` when they overlap."""
    scope = win.where((F.upper(F.trim("layer")) == "ODS") & (scope_group_id(F.col("group")) == F.lit(group)))
    if planned:
        shared = scope.where(F.col("table_name").isin(list(planned)))
        overlap = shared.agg(F.count(F.lit(1)) > 0).scalar()
        scope = scope.where(~overlap | F.col("table_name").isin(list(planned)))
    cols = columns_list(scope)
    return cols.select("table_name", "ordinal", "name", "type", "comment")


# ---- runnable jobs ---------------------------------------------------------------

def _win(spark: SparkSession, source_dir: str) -> DataFrame:
    return winning_files(read_table(spark, source_dir, "meta_table"))


def run_catalog_tables_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables_list(_win(spark, source_dir))


def run_catalog_columns_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    return columns_list(_win(spark, source_dir))


def run_catalog_relations_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    return relations_list(_win(spark, source_dir))


def run_catalog_lineage_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage_list(_win(spark, source_dir))


def run_table_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return cards(_win(spark, source_dir))


def run_card_hash_embedding(spark: SparkSession, source_dir: str, dim: int = DEFAULT_DIM) -> DataFrame:
    return hash_embedding(cards(_win(spark, source_dir)), dim)


def run_schema_harvest(spark: SparkSession, source_dir: str, wanted: Sequence[tuple[str, str]] = ()) -> DataFrame:
    return harvest(read_table(spark, source_dir, "schema_column"), wanted)


def run_scope_catalog_columns(spark: SparkSession, source_dir: str, group: str = "po",
                              planned: Sequence[str] = ()) -> DataFrame:
    return scope_columns(_win(spark, source_dir), group, planned)
